"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are split into blocks, and each pair of blocks (a tile) is scored as one matrix product. The
score matrix is never stored or shuffled. Each query tracks a range containing its k-th best score. Each pass builds
a histogram over that range and narrows it to the bin where the cumulative count from the top reaches k. Once that
bin holds exactly the remaining results, or a single value, a final pass selects the candidates that score above
the bin and those with the smallest ids within it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.llm.workspace import Workspace, choose_group_count

# Each vector is shuffled once per block of the other side, so blocks are as large as a task can handle.
BLOCK_ROWS = 32_768
BLOCK_COMPONENTS = 4 << 20
BINS = 1024

_SCORE_BATCH_SIZE = 1 << 18
_NORM_EXPR = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2)))"
_BIN_WIDTH_EXPR = "((high - low) DIV {bins} + 1)"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Integer scores are identical on every machine, so ties are exact. Rows are dropped if the embedding is null or
    contains a null, NaN or infinite component.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.where(is_finite).selectExpr("vec_id", vector_expr)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = BINS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties are broken by smallest id, a query with fewer than
    ``k`` candidates returns them all, and a query never matches its own id. Rows with a null id, vector or component
    are dropped, and duplicate ids keep the greatest vector. Shorter vectors are zero-padded. Other columns are
    ignored, and an empty input returns no rows. Raises ``ValueError`` if scores might not fit in 62 bits. The result
    does not depend on ``bins`` or ``block_rows``.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be 1 or more, and bins 2 or more")
    with Workspace(queries.sparkSession) as work:
        queries, candidates = work.keep(_deduplicate_vectors(queries)), work.keep(
            _deduplicate_vectors(candidates)
        )
        (num_queries, query_norm, query_dim), (
            num_candidates,
            candidate_norm,
            candidate_dim,
        ) = (
            df.selectExpr(
                "count(*)", "coalesce(max(norm), 0)", "coalesce(max(size(vector)), 0)"
            ).first()
            for df in (queries, candidates)
        )
        if query_norm * candidate_norm >= 2**61:
            raise ValueError(
                "The inner products of these vectors may overflow; use a smaller scale"
            )
        # Floating-point products are much faster, and exact as long as every sum fits in the mantissa.
        dtype = np.float64 if query_norm * candidate_norm < 2**52 else np.int64

        def scan_tiles(
            searches: DataFrame, num_searches: int, reduce: Callable, schema: str
        ) -> DataFrame:
            grid = compute_tile_grid(
                work.spark,
                num_searches,
                num_candidates,
                max(query_dim, candidate_dim),
                block_rows,
            )
            return _map_tiles(
                searches, candidates, *grid, partial(_score_tile, reduce, dtype), schema
            )

        bound = f"(ceil(norm * {candidate_norm * 1.000001!r}D) + 1)"
        searches = queries.selectExpr(
            "vec_id AS query_id",
            "vector",
            f"-{bound} AS low",
            f"{bound} AS high",
            f"{k}L AS wanted",
            "true AS open",
        )
        num_open = num_queries
        while num_open:
            histograms = scan_tiles(
                searches.where("open"),
                num_open,
                partial(_score_histograms, bins),
                "query_id long, bin long, scores long",
            )
            searches = work.keep(_narrow_score_ranges(searches, histograms, bins))
            num_open = searches.where("open").count()
        selected = scan_tiles(
            searches,
            num_queries,
            _select_candidates,
            "query_id long, vec_id long, score long",
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return work.result(
            selected.selectExpr("query_id", rank_expr, "vec_id", "score").where(
                f"rank <= {k}"
            )
        )


def compute_tile_grid(
    spark: SparkSession,
    queries: int,
    candidates: int,
    depth: int,
    block_rows: int = BLOCK_ROWS,
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks for vectors of up to ``depth`` dimensions."""
    rows_per_block = min(block_rows, ceil(BLOCK_COMPONENTS / max(depth, 1)))
    return ceil(max(queries, 1) / rows_per_block), choose_group_count(
        spark, candidates, rows_per_block
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    deduplicated = valid_vectors.groupBy(expr("CAST(vec_id AS long) AS vec_id")).agg(
        expr("max(vector) AS vector")
    )
    return deduplicated.selectExpr("*", f"{_NORM_EXPR} AS norm")


def _map_tiles(
    searches: DataFrame,
    candidates: DataFrame,
    grid_rows: int,
    grid_cols: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pairing of the ``grid_rows`` query blocks and ``grid_cols`` candidate blocks."""
    row_start = f"pmod(xxhash64(query_id), {grid_rows}) * {grid_cols}"
    col_start = f"pmod(xxhash64(vec_id), {grid_cols})"
    left = searches.selectExpr(
        f"explode(sequence({row_start}, {row_start} + {grid_cols - 1})) AS tile", "*"
    )
    right = candidates.selectExpr(
        f"explode(sequence({col_start}, {grid_rows * grid_cols - 1}L, {grid_cols}L)) AS tile",
        "*",
    )
    return (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(lambda a, b: func(a, b), schema)
    )


def _score_tile(
    reduce: Callable, number: type, searches: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Score batches of queries against the candidates, sorted by id, and apply ``reduce`` to each score matrix."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_matrix(searches["vector"], number)
    candidate_matrix = _to_matrix(candidates["vector"], number)
    state = {
        name: searches[name].to_numpy()
        for name in ("query_id", "low", "high", "wanted")
    }
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])

    def score_batches() -> Iterator[pa.Table]:
        batch_size = _SCORE_BATCH_SIZE // max(len(ids), BINS) + 1
        for start in range(0, max(len(searches), 1), batch_size):
            batch = {
                name: column[start : start + batch_size]
                for name, column in state.items()
            }
            scores = (
                query_matrix[start : start + batch_size, :dim]
                @ candidate_matrix[:, :dim].T
            ).astype(np.int64)
            is_eligible = (scores >= batch["low"][:, None]) & (
                ids != batch["query_id"][:, None]
            )
            yield reduce(batch, ids, scores, is_eligible)

    return pa.concat_tables(score_batches())


def _to_matrix(vectors: pa.ChunkedArray, number: type) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), number)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _score_histograms(
    bins: int, searches: dict, ids: np.ndarray, scores: np.ndarray, in_reach: np.ndarray
) -> pa.Table:
    """Return each query's score histogram for one tile.

    Bins below the one where this tile alone reaches ``wanted`` are pruned, as they can't contain the k-th score.
    """
    low, high, remaining = (
        searches[name][:, None] for name in ("low", "high", "wanted")
    )
    flat_bins = (scores - low) // ((high - low) // bins + 1) + bins * np.arange(
        len(scores)
    )[:, None]
    counts = np.bincount(
        flat_bins[in_reach & (scores <= high)], minlength=bins * len(scores)
    ).reshape(-1, bins)
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_ids = np.nonzero((counts > 0) & (counts_above < remaining))
    return pa.table(
        {
            "query_id": searches["query_id"][rows],
            "bin": bin_ids,
            "scores": counts[rows, bin_ids],
        }
    )


def _narrow_score_ranges(
    searches: DataFrame, histograms: DataFrame, bins: int
) -> DataFrame:
    """Narrow each range to the bin containing the k-th score. Queries without a histogram keep their range."""
    above_expr = (
        "sum(scores) OVER (PARTITION BY query_id ORDER BY bin DESC) - scores AS above"
    )
    totals = (
        histograms.groupBy("query_id", "bin")
        .agg(expr("sum(scores) AS scores"))
        .selectExpr("*", above_expr)
    )
    query_histograms = totals.groupBy("query_id").agg(
        expr("collect_list(struct(bin, scores, above)) AS histogram")
    )
    bin_width = _BIN_WIDTH_EXPR.format(bins=bins)
    return (
        searches.join(query_histograms, "query_id", "left")
        .withColumn(
            "edge", expr("array_min(filter(histogram, bar -> bar.above < wanted))")
        )
        .selectExpr(
            "query_id",
            "vector",
            f"coalesce(low + edge.bin * {bin_width}, low) AS low",
            f"least(low + (edge.bin + 1) * {bin_width} - 1, high) AS high",
            "wanted - coalesce(edge.above, 0) AS wanted",
            f"coalesce(edge.above + edge.scores > wanted AND {bin_width} > 1, false) AS open",
        )
    )


def _select_candidates(
    searches: dict, ids: np.ndarray, scores: np.ndarray, in_reach: np.ndarray
) -> pa.Table:
    in_cutoff_bin = in_reach & (scores <= searches["high"][:, None])
    over_limit = in_cutoff_bin & (
        in_cutoff_bin.cumsum(axis=1, dtype=np.int32) > searches["wanted"][:, None]
    )
    rows, cols = np.nonzero(in_reach & ~over_limit)
    return pa.table(
        {
            "query_id": searches["query_id"][rows],
            "vec_id": ids[cols],
            "score": scores[rows, cols],
        }
    )

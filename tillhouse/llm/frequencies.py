"""Split the distinct texts of a corpus into blocks and compute the corpus frequency of each block's fingerprints.

Each block pre-aggregates its fingerprints, so even a hot key shared by a third of all documents is sent once per block.
Partial counts are bucketed by fingerprint and summed, and each bucket returns totals to each block in request order.
Neither requests nor responses carry documents or positions, which keeps both shuffles to a few bytes per fingerprint.

A block's texts are stored contiguously, so requests are built map-side and texts are shuffled only to cogroup them with
the responses. If a file or input split ends inside a block, each contiguous *run* of texts sends its own requests.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from tillhouse.llm.arrays import (
    Texts,
    run_start_mask,
    to_list_array,
    release_memory,
    run_lengths,
)
from tillhouse.llm.corpus import (
    DIGEST_EXPR,
    select_id_and_text,
    configure_arrow_batches,
)
from tillhouse.llm.workspace import Workspace, choose_group_count

BLOCK_BYTES = 3 << 20
_ROW_OVERHEAD_BYTES = 64
# A run is identified by the text_no of its first text.
_ROUTING_KEY_SCHEMA = "bucket long, text_no long"
_INT32_MAX = np.iinfo(np.int32).max

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DistinctTexts:
    """Deduplicated texts. ``rows`` has ``text_no``, ``digest``, ``first_id`` (the minimum ``doc_id``) and ``text``."""

    rows: DataFrame
    count: int
    size: int
    work: Workspace

    @classmethod
    def of(cls, docs: DataFrame, workspace: Workspace) -> "DistinctTexts":
        """Deduplicate texts using map-side partial aggregation and materialize the result in the workspace."""
        configure_arrow_batches(workspace.spark)
        by_digest = select_id_and_text(docs).groupBy(expr(f"{DIGEST_EXPR} AS digest"))
        deduplicated = by_digest.agg(
            expr("min(doc_id) AS first_id"), expr("first(text) AS text")
        )
        rows = workspace.keep(
            deduplicated.selectExpr(
                "monotonically_increasing_id() AS text_no",
                "*",
                f"octet_length(text) + {_ROW_OVERHEAD_BYTES} AS weight",
            )
        )
        return cls(
            rows,
            *rows.selectExpr("count(*)", "coalesce(sum(weight), 0)").first(),
            workspace,
        )

    def with_frequencies(
        self,
        fingerprint_fn: Callable[[Texts], np.ndarray],
        process_fn: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across all texts, then map each block to rows of ``schema`` with ``process_fn``.

        ``process_fn`` also receives a lookup that maps the full array of its block's fingerprints to corpus counts.
        Fingerprints with the same bucket and low 32 bits are counted together. These rare collisions can
        overestimate a count, but counts are never underestimated and are consistent across blocks.
        """
        num_groups = choose_group_count(self.work.spark, self.size, BLOCK_BYTES)
        # Deduplication left the texts ordered by digest, so blocks with equal row counts are similar in size.
        texts_per_block = max(ceil(self.count / num_groups), 1)

        def build_requests(run: pa.Table) -> pa.RecordBatch:
            hashes, counts = np.unique(
                fingerprint_fn(Texts.of(run["text"])), return_counts=True
            )
            buckets = (
                (hashes >> np.uint64(32)) * np.uint64(num_groups) >> np.uint64(32)
            ).view(np.int64)
            is_bucket_start = run_start_mask(buckets)
            columns = {
                "bucket": buckets[is_bucket_start],
                "text_no": np.full(is_bucket_start.sum(), run["text_no"][0].as_py()),
                "keys": to_list_array(
                    hashes.astype(np.int32), run_lengths(is_bucket_start)
                ),
                "counts": to_list_array(
                    counts.astype(np.int32), run_lengths(is_bucket_start)
                ),
            }
            release_memory()
            return pa.record_batch(columns)

        def process_run(run: pa.Table, responses: pa.Table) -> pa.Table:
            totals = (
                responses.sort_by("bucket")["counts"]
                .combine_chunks()
                .flatten()
                .to_numpy()
            )
            result = process_fn(
                run, lambda hashes: totals[np.unique(hashes, return_inverse=True)[1]]
            )
            release_memory()
            return result

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            # A run without fingerprints has no responses, so it is processed with an adjacent run.
            split_points = np.unique(responses["text_no"].to_numpy())[1:]
            return pa.concat_tables(
                map(
                    process_run,
                    _split_at_text_numbers(block, split_points),
                    _split_at_text_numbers(responses, split_points),
                )
            )

        def group_by_block(df: DataFrame) -> GroupedData:
            return df.withColumn(
                "block", expr(f"text_no DIV {texts_per_block}")
            ).groupBy("block")

        requests = self.rows.select("text_no", "text").mapInArrow(
            lambda batches: map(
                build_requests, _iter_contiguous_runs(batches, texts_per_block)
            ),
            f"{_ROUTING_KEY_SCHEMA}, keys array<int>, counts array<int>",
        )
        responses = self.work.keep(
            requests.groupBy("bucket").applyInArrow(
                _sum_counts, f"{_ROUTING_KEY_SCHEMA}, counts array<int>"
            )
        )
        blocks = group_by_block(self.rows.select("text_no", "first_id", "text"))
        return blocks.cogroup(group_by_block(responses)).applyInArrow(
            process_block, schema
        )


def _iter_contiguous_runs(
    batches: Iterator[pa.RecordBatch], texts_per_block: int
) -> Iterator[pa.Table]:
    """Yield a task's texts as contiguous runs, split at block boundaries and gaps in ``text_no``."""
    run_batches, last_text_no = [], -1
    for batch in batches:
        text_numbers = batch["text_no"].to_numpy()
        is_run_start = (text_numbers % texts_per_block == 0) | (
            np.diff(text_numbers, prepend=last_text_no) != 1
        )
        for start, end in pairwise(
            np.union1d(np.flatnonzero(is_run_start), [0, len(batch)])
        ):
            if is_run_start[start] and run_batches:
                yield pa.Table.from_batches(run_batches)
                run_batches = []
            run_batches.append(batch[start:end])
            last_text_no = text_numbers[end - 1]
    if run_batches:
        yield pa.Table.from_batches(run_batches)


def _split_at_text_numbers(table: pa.Table, split_points: np.ndarray) -> list[pa.Table]:
    """Sort the table by ``text_no`` and split it before each of the ascending ``split_points``."""
    table = table.sort_by("text_no")
    offsets = [
        0,
        *np.searchsorted(table["text_no"].to_numpy(), split_points),
        len(table),
    ]
    return [table[start:end] for start, end in pairwise(offsets)]


def _sum_counts(questions: pa.Table) -> pa.Table:
    keys, counts = (questions[name].combine_chunks() for name in ("keys", "counts"))
    key_indices = np.unique(keys.flatten().to_numpy(), return_inverse=True)[1]
    totals = np.minimum(
        np.bincount(key_indices, counts.flatten().to_numpy()), _INT32_MAX
    ).astype(np.int32)
    corpus_counts = to_list_array(totals[key_indices], keys.value_lengths().to_numpy())
    return questions.select(["bucket", "text_no"]).append_column(
        "counts", corpus_counts
    )

"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of the shorter
substrings inside it, so identical windows have the same anchor. Adjacent windows usually share an anchor too, and
each such run of windows is shuffled as one *passage*.

1. Identical texts are deduplicated, and anchors are counted over the corpus. A passage whose anchor occurs once
   can't contain a duplicate and is filtered out.
2. The other passages are partitioned by anchor into shards of bounded size. Each shard's suffix array is built bucket
   by bucket (:mod:`tillhouse.llm.suffix_array`). Identical windows are adjacent in it, and all but those of the
   earliest document are marked for removal.
3. An anchor too frequent for one shard is salted across several. Its unmarked windows are then repartitioned by
   their full content and sorted in a second pass.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    indices_within_segments,
    run_lengths,
)
from tillhouse.llm.corpus import DIGEST_EXPR, select_id_and_text
from tillhouse.llm.frequencies import DistinctTexts, FrequencyLookup
from tillhouse.llm.suffix_array import SuffixSorter
from tillhouse.llm.workspace import Workspace, choose_group_count

SHARD_BYTES = 2 << 20
PASSAGES_PER_ANCHOR = 8192

_MAX_WINDOWS = 1024
_CHUNK_SIZE = 1 << 15
_INT64_MAX = np.iinfo(np.int64).max
_PASSAGES_SCHEMA = (
    "route int, spread boolean, text_no long, first_id long, start int, passage binary"
)
_SHARD_RESULT_SCHEMA = "text_no long, first_id long, start int, end int, passage binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, passages_per_anchor: int = PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns per row ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and ``end`` byte
    offsets) and ``kept`` (the remaining bytes; a span may split a character). Matches are found on the original input
    and never cross document boundaries. A repeat within one document is kept unless an earlier one contains it too.

    Null texts are treated as empty, and long texts are not truncated. Rows that share an id each get a result and are
    not deduplicated against each other. Null ids sort last. Other columns are ignored; empty input gives empty output.
    ``passages_per_anchor`` is the frequency above which an anchor is salted, and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    with Workspace(docs.sparkSession) as workspace:
        texts = DistinctTexts.of(docs, workspace)
        passages = texts.with_frequencies(
            lambda block: _anchored_runs(block, min_bytes)[0],
            partial(
                _find_shared_passages,
                min_bytes=min_bytes,
                passages_per_anchor=passages_per_anchor,
            ),
            _PASSAGES_SCHEMA,
        )
        first_pass = workspace.keep(
            _sort_in_shards(workspace.keep(passages), min_bytes)
        )
        unresolved_windows = first_pass.where("passage IS NOT NULL").selectExpr(
            "hash(passage) AS route",
            "false AS spread",
            "text_no",
            "first_id",
            "start",
            "passage",
        )
        duplicate_spans = first_pass.where("passage IS NULL").unionByName(
            _sort_in_shards(unresolved_windows, min_bytes)
        )
        spans_by_text = workspace.result(
            texts.rows.select("text_no", "digest", "first_id").join(
                _merge_spans(duplicate_spans), "text_no", "left"
            )
        )
    return _remove_spans(select_id_and_text(docs), spans_by_text, min_bytes)


def _anchored_runs(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start offset and window count of each run. Every window belongs to exactly one run."""
    start_limits = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    boundaries = np.union1d(texts.offsets, start_limits)
    anchors = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(texts.data) - min_bytes + 1, _CHUNK_SIZE):
        min_hashes = _window_min_hashes(
            texts.data[chunk_start : chunk_start + _CHUNK_SIZE + min_bytes - 1],
            min_bytes,
        )
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(min_hashes)]
                    )
                )
            ]
            - chunk_start
        ] = True
        # Cap the run length: periodic text has a single anchor and would otherwise become one huge passage.
        split_points = np.arange(0, len(min_hashes), _MAX_WINDOWS // 2)
        is_run_start[
            split_points[~np.logical_or.reduceat(is_run_start, split_points)]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        anchors.append(min_hashes[run_starts])
        starts.append(run_starts + chunk_start)
    anchors = np.concatenate(anchors)
    starts = np.concatenate(starts)
    window_counts = np.diff(starts, append=len(texts.data) - min_bytes + 1)
    within_text = starts < start_limits[texts.owners(starts)]
    return mix64(anchors[within_text]), starts[within_text], window_counts[within_text]


def _window_min_hashes(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimum hash over substrings 9/16 of its length. Hashes and minima both use doubling."""
    anchor_bytes = min_bytes * 9 // 16
    hashes, width = data + ODD_MULTIPLIER, 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = (
            hashes[:-step] * (ODD_MULTIPLIER + np.uint64(2 * width << 32))
            + hashes[step:]
        )
        width += step
    hashes *= ODD_MULTIPLIER
    while width < min_bytes:
        step = min(width - anchor_bytes + 1, min_bytes - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _find_shared_passages(
    block: pa.Table,
    frequencies: FrequencyLookup,
    min_bytes: int,
    passages_per_anchor: int,
) -> pa.Table:
    texts = Texts.of(block["text"])
    anchors, starts, window_counts = _anchored_runs(texts, min_bytes)
    anchor_counts = frequencies(anchors)
    anchors, starts, window_counts, anchor_counts = (
        values[anchor_counts > 1]
        for values in (anchors, starts, window_counts, anchor_counts)
    )
    row_indices = texts.owners(starts)
    text_nos = block["text_no"].to_numpy()[row_indices]
    num_salts = ((anchor_counts - 1) // passages_per_anchor + 1).astype(np.uint64)
    salts = mix64((text_nos + starts).view(np.uint64)) % num_salts
    columns = {
        "route": mix64(anchors + salts).astype(np.int32),
        "spread": num_salts > 1,
        "text_no": text_nos,
        "first_id": block["first_id"].fill_null(_INT64_MAX).to_numpy()[row_indices],
        "start": (starts - texts.offsets[row_indices]).astype(np.int32),
        "passage": texts.excerpts(starts, window_counts + min_bytes - 1),
    }
    return pa.table(columns)


def _sort_in_shards(passages: DataFrame, min_bytes: int) -> DataFrame:
    def sort_shard(shard: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(shard, min_bytes)

    total_bytes = passages.selectExpr(
        "coalesce(sum(octet_length(passage)), 0)"
    ).first()[0]
    num_shards = choose_group_count(passages.sparkSession, total_bytes, SHARD_BYTES)
    sharded_passages = passages.withColumn("route", expr(f"pmod(route, {num_shards})"))
    return sharded_passages.groupBy("route").applyInArrow(
        sort_shard, _SHARD_RESULT_SCHEMA
    )


def _find_repeats_in_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans to remove (null ``passage``) and unresolved windows of salted anchors (non-null ``passage``)."""
    # Deduplicate the passages, tracking the smallest document id for each.
    passages = shard["passage"].combine_chunks().dictionary_encode()
    distinct_passages = Texts.of(passages.dictionary)
    passage_indices = passages.indices.to_numpy()
    doc_ids = shard["first_id"].to_numpy()
    passage_min_ids = np.full(distinct_passages.rows, _INT64_MAX)
    np.minimum.at(passage_min_ids, passage_indices, doc_ids)
    window_min_ids = _min_doc_id_per_window(
        distinct_passages, passage_min_ids, min_bytes
    )

    window_counts = distinct_passages.sizes[passage_indices] - min_bytes + 1
    row_indices = np.repeat(np.arange(len(shard)), window_counts)
    window_offsets = indices_within_segments(window_counts)
    positions = (
        np.repeat(distinct_passages.offsets[passage_indices], window_counts)
        + window_offsets
    )
    is_duplicate = window_min_ids[positions] < np.repeat(doc_ids, window_counts)
    starts = np.repeat(shard["start"].to_numpy(), window_counts) + window_offsets

    def build_span_table(
        first: np.ndarray, last: np.ndarray, content: pa.Array
    ) -> pa.Table:
        span_cols = {
            "start": starts[first].astype(np.int32),
            "end": (starts[last] + min_bytes).astype(np.int32),
        }
        id_cols = {
            name: shard[name].take(row_indices[first])
            for name in ("text_no", "first_id")
        }
        return pa.table({**id_cols, **span_cols, "passage": content})

    run_starts, run_ends = Texts(is_duplicate, sizes_to_offsets(window_counts)).runs(
        is_duplicate
    )
    duplicate_spans = build_span_table(
        run_starts, run_ends - 1, pa.nulls(len(run_starts), pa.binary())
    )
    unresolved = np.flatnonzero(
        np.repeat(shard["spread"].to_numpy(), window_counts) & ~is_duplicate
    )
    unresolved_windows = build_span_table(
        unresolved,
        unresolved,
        distinct_passages.excerpts(
            positions[unresolved], np.full(len(unresolved), min_bytes)
        ),
    )
    return pa.concat_tables([duplicate_spans, unresolved_windows])


def _min_doc_id_per_window(
    passages: Texts, passage_min_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the smallest id of any document containing each window, indexed by the window's byte offset."""
    window_counts = passages.sizes - min_bytes + 1
    window_min_ids = np.repeat(passage_min_ids, passages.sizes)
    sorter = SuffixSorter(passages.data)
    for suffixes in sorter.buckets(
        np.repeat(passages.offsets[:-1], window_counts)
        + indices_within_segments(window_counts)
    ):
        is_run_start = np.ones(len(suffixes), bool)
        is_run_start[1:] = ~sorter.share_prefix(suffixes[:-1], suffixes[1:], min_bytes)
        run_min_ids = np.minimum.reduceat(
            window_min_ids[suffixes], np.flatnonzero(is_run_start)
        )
        window_min_ids[suffixes] = np.repeat(run_min_ids, run_lengths(is_run_start))
    return window_min_ids


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    boundaries = spans.groupBy("text_no").agg(
        expr("sort_array(collect_list(start)) AS starts"),
        expr("sort_array(collect_list(end)) AS ends"),
    )
    # With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    return boundaries.selectExpr(
        "text_no",
        """zip_with(filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
                    filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1)),
                    (start, end) -> named_struct('start', start, 'end', end)) AS spans""",
    )


def _remove_spans(
    docs: DataFrame, spans_by_text: DataFrame, min_bytes: int
) -> DataFrame:
    """Remove the duplicate spans from each document.

    Only a text's first document matches in the join, which avoids hot keys. Later copies of at least ``min_bytes``
    bytes have all their content removed.
    """
    hashed_docs = docs.selectExpr(
        "doc_id", f"{DIGEST_EXPR} AS digest", "CAST(text AS binary) AS content"
    )
    joined = hashed_docs.join(
        spans_by_text,
        (hashed_docs["digest"] == spans_by_text["digest"])
        & hashed_docs["doc_id"].eqNullSafe(spans_by_text["first_id"]),
        "left",
    )
    spans_expr = f"""IF(text_no IS NULL AND length(content) >= {min_bytes},
                   array(named_struct('start', 0, 'end', length(content))), coalesce(spans, array()))"""
    retained_expr = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(content)),
                       (start, end) -> CAST(substring(content, start + 1, end - start) AS string))"""
    return joined.withColumn("spans", expr(spans_expr)).selectExpr(
        "doc_id",
        "CAST(length(content) AS long) AS n_bytes",
        "spans",
        f"CAST(concat_ws('', {retained_expr}) AS binary) AS kept",
    )

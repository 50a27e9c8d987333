"""Shards are balanced, slots are contiguous, and label propagation cuts far fewer edges than the initial assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.rows import row_multiset, documents, edge_case_rows
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.sharding import shard_documents
from tillhouse.sources.literals import literal_table


def assert_balanced_and_complete(assignments, rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert row_multiset(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == row_multiset(expected)


def test_duplicate_texts_in_sample_data_share_a_shard(spark, medium):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(medium / "documents.parquet").to_pylist()
    ]
    assignments = balanced_shards(spark, medium).collect()
    assert_balanced_and_complete(assignments, rows, 24)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )


def test_oversized_group_fills_one_shard_and_overflows(spark):
    rows = [
        *(
            (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id}")
            for doc_id in range(300)
        ),
        *edge_case_rows(),
    ]
    assignments = shard_documents(documents(spark, rows), 7).collect()
    assert_balanced_and_complete(assignments, rows, 7)
    assert (
        max(
            Counter(
                row.shard for row in assignments if row.text_crc32 == zlib.crc32(b"hot")
            ).values()
        )
        >= 40
    )


def test_swaps_between_full_shards_reduce_edge_cut(spark, caplog):
    rng = random.Random(4)
    rows = [(doc_id, str(doc_id)) for doc_id in range(240)]
    edges = [
        (doc_id, doc_id - doc_id % 6 + rng.randrange(6))
        for doc_id in range(240)
        for _ in range(4)
    ]
    edges_df = literal_table(
        spark, [*edges, (1, None), (2, 999)], "left_id long, right_id long"
    )

    def count_cut_edges(max_steps):
        assignments = shard_documents(
            documents(spark, rows), 4, edges_df, max_steps
        ).collect()
        assert_balanced_and_complete(assignments, rows, 4)
        shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)

    assert count_cut_edges(4) < 0.35 * count_cut_edges(0)
    assert "stopped after 0 steps" in caplog.text


def test_results_do_not_depend_on_broadcasting(spark, monkeypatch, no_broadcasts):
    docs_df = documents(
        spark,
        [
            (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id // 2))
            for doc_id in range(7000)
        ],
    )
    broadcast_result = row_multiset(shard_documents(docs_df, 2))
    monkeypatch.setattr("tillhouse.llm.workspace.MAX_BROADCAST_ROWS", 0)
    assert row_multiset(shard_documents(docs_df, 2)) == broadcast_result


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 5).collect() == []

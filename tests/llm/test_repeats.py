"""Suffixes sort lexicographically, and repeated-substring removal matches a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.llm.queries import repeat_removal
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter


def brute_force_remove_repeats(rows, length):
    """Yield the document ID, original byte size, removed spans and remaining bytes for each row."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for (doc_id, _), (sort_key, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


def test_suffix_buckets_are_sorted_lexicographically():
    rng = random.Random(3)
    random_bytes = bytes(rng.choices(b"\0ab\xff", k=700))
    for data in [
        b"",
        b"x",
        b"\0" * 200,
        b"a" * 1000,
        b"abc" * 300,
        random_bytes,
        random_bytes * 3,
        random_text(1, 200).encode() * 2,
    ]:
        sorter = SuffixSorter(np.frombuffer(data, np.uint8))
        buckets = list(sorter.buckets(np.arange(len(data)), bucket_size=128))
        assert np.concatenate(buckets).tolist() == sorted(
            range(len(data)), key=lambda start: data[start:]
        )
    assert len(buckets) > 10 and max(map(len, buckets)) < 400


@pytest.mark.parametrize(("length", "passages_per_anchor"), [(50, 8192), (20, 3)])
def test_repeat_removal_matches_brute_force(spark, length, passages_per_anchor):
    shared_text = random_text(1, 40)
    base_text = random_text(2, 300)
    rows = [
        (
            doc_id,
            f"{random_text(100 + doc_id, doc_id % 30)} {shared_text} {random_text(300 + doc_id, 9)}",
        )
        for doc_id in range(60)
    ]
    rows += [
        (70, base_text),
        (71, base_text),
        (72, base_text.replace("kalo", "é", 9)),
        (65, base_text[200:250]),
        (66, base_text[400:449]),
    ]
    rows += [
        (80, "ab" * 3000),
        (81, "x" + "ab" * 40 + "y"),
        (82, random_text(3, 20) * 3),
        (83, "short"),
        (84, "short"),
    ]
    rows += [
        (90, "q" * 30),
        (91, "q" * 30),
        (92, "q" * 60),
        (93, random_text(4, 40)),
        (93, random_text(4, 45)),
        (None, shared_text),
    ]
    rows += edge_case_rows()
    result_df = remove_repeats(documents(spark, rows), length, passages_per_anchor)
    assert row_multiset(
        result_df, "doc_id", "n_bytes", "spans", "kept"
    ) == row_multiset(brute_force_remove_repeats(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_digests_match_brute_force_on_sample_data(spark, small):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(small / "documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert row_multiset(repeat_removal(spark, small)) == row_multiset(expected)

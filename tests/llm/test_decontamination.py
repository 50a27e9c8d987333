"""Test that inverted index search matches a brute-force sliding-window scan of every document."""

import hashlib
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import collect_set

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.llm.decontamination import detect_contamination, decontaminate
from tillhouse.llm.inverted_index import PositionalIndex
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.operators import joins
from tillhouse.sources.literals import literal_table

# Synthetic benchmark data.
QUESTION = random_text(1, 25)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"{QUESTION} {random_text(2, 5)}"),
    (9, "Short Item"),
    (2, "la " * 12),
    (3, "É"),
    (4, None),
    (5, "?!"),
    (6, "Kİ🙂x"),
    (None, "nobody's item"),
]


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add("" if item_id is None else str(item_id))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


def build_corpus():
    words = QUESTION.split()
    rows = [
        (1, f"{random_text(5, 30)} {QUESTION}. {random_text(6, 30)}"),
        (2, ",\n".join(words[3:13]).replace("k", "K")),
    ]
    rows += [
        (3, " ".join(words[3:12])),
        (4, "a SHORT_item, short item"),
        (5, "la " * 500),
        (6, "é"),
        (7, "É"),
    ]
    rows += [
        (20 + i, " ".join([*words[:i], "other", *words[i + 1 : 10]])) for i in range(10)
    ]
    rows += [
        (40, "kİ🙂X"),
        (41, "ki🙂x"),
        (42, "\N{KELVIN SIGN}İ🙂x"),
        (43, "@[`{\x7f\x80"),
    ]
    return [
        *rows,
        (8, "Nobody's item"),
        (None, QUESTION),
        (1, "clean"),
        rows[1],
        *edge_case_rows(),
    ]


def create_benchmark_df(spark, items):
    return literal_table(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS terms", "0 AS phrase"
    )


def test_report_matches_brute_force(spark):
    report_df = detect_contamination(
        documents(spark, build_corpus()), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert row_multiset(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == row_multiset(brute_force_contamination(build_corpus(), BENCHMARK_ITEMS, 10))


def test_drops_contaminated_rows_with_broadcast_disabled(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("tillhouse.llm.workspace.MAX_BROADCAST_ROWS", 0)
    docs = documents(spark, build_corpus())
    clean_df = decontaminate(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS), window=4
    )
    expected = [
        row
        for row, stats in zip(
            build_corpus(),
            brute_force_contamination(build_corpus(), BENCHMARK_ITEMS, 4),
        )
        if not stats[2]
    ]
    assert clean_df.columns == docs.columns and row_multiset(
        clean_df, "doc_id", "text"
    ) == row_multiset(expected)


def test_salts_skewed_join_keys_for_large_benchmark(spark, monkeypatch, no_broadcasts):
    salted_keys = set()
    original_hot_keys = joins.hot_keys

    def record_hot_keys(df, key):
        hot_keys_df = original_hot_keys(df, key)
        if not hot_keys_df.isEmpty():
            salted_keys.add(key)
        return hot_keys_df

    monkeypatch.setattr("tillhouse.llm.workspace.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 10)
    monkeypatch.setattr(joins, "hot_keys", record_hot_keys)
    rows = [
        (
            doc_id,
            f"{random_text(100 + doc_id, 5)} {QUESTION if doc_id % 3 == 0 else ''}",
        )
        for doc_id in range(120)
    ]
    report_df = detect_contamination(
        documents(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert row_multiset(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == row_multiset(brute_force_contamination(rows, BENCHMARK_ITEMS, 10))
    assert salted_keys >= {"term", "number", "phrase"}


def test_phrase_and_proximity_search_on_persisted_index(spark, tmp_path):
    texts = [
        "the quick brown fox",
        "the quick and brown fox",
        "brown quick fox",
        "quick a b brown fox",
        "quick brown",
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path))
    index = PositionalIndex.open(spark, str(tmp_path))
    queries_df = literal_table(
        spark, [("q", "Quick, brown fox"), ("none", "")], "query_id string, text string"
    )
    assert row_multiset(index.search(queries_df)) == row_multiset([("q", 0, 1, 3)])
    assert row_multiset(index.search(queries_df, slack=1), "doc_id") == row_multiset(
        [(0,), (1,), (2,)]
    )


def test_index_build_does_not_sort_or_shuffle(spark, writes, tmp_path):
    PositionalIndex.build(
        literal_table(spark, [(1, QUESTION)], "doc_id long, text string"), str(tmp_path)
    )
    plans = "".join(execution.executedPlan().toString() for execution in writes)
    assert "posexplode" in plans and not re.search("Sort|Aggregate|Exchange", plans)


def test_postings_cover_every_word_in_edge_case_rows(spark, tmp_path):
    index = PositionalIndex.build(documents(spark, edge_case_rows()), str(tmp_path))
    expected_postings = {}
    for doc_id, text in edge_case_rows():
        for position, word in enumerate(split_words(text)):
            expected_postings.setdefault(word, set()).add((doc_id, position))
    postings_df = index.postings.join(index.documents, "doc_key").selectExpr(
        "term", "(doc_id, position) AS place"
    )
    posting_lists = postings_df.groupBy("term").agg(collect_set("place")).collect()
    assert {frozenset(map(tuple, postings)) for _, postings in posting_lists} == set(
        map(frozenset, expected_postings.values())
    )
    assert row_multiset(index.documents, "doc_id") == row_multiset(
        row[:1] for row in edge_case_rows()
    )


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report_df = detect_contamination(
        documents(spark, [(1, "two words")]), create_benchmark_df(spark, [])
    )
    assert row_multiset(
        report_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == row_multiset([(1, 2, 0, [])])


def test_sample_digests_match_brute_force(spark, medium):
    rows, items = (
        list(
            zip(
                *pq.read_table(medium / f"{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            rows, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert row_multiset(benchmark_contamination(spark, medium)) == row_multiset(
        expected
    )

"""Signatures cover every similar pair, and edges and components match a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text, word
from tillhouse.llm.arrays import Texts
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.queries import jaccard_components
from tillhouse.llm.shingles import PrefixScheme, Shingles
from tillhouse.llm.workspace import Workspace
from tillhouse.sources.literals import literal_table


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(texts, width, threshold):
    shingle_sets = [shingle_set(text, width) for text in texts]
    pairs = combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    similarities = {
        (a, b): Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def brute_force_clusters(rows, width, threshold):
    clusters = [{index} for index in range(len(rows))]
    for a, b in find_similar_pairs([text for _, text in rows], width, threshold):
        merged = clusters[a] | clusters[b]
        for index in merged:
            clusters[index] = merged
    for (doc_id, text), cluster in zip(rows, clusters):
        ids = [rows[index][0] for index in cluster if rows[index][0] is not None]
        yield doc_id, len(shingle_set(text, width)), min(ids, default=None)


def generate_near_duplicates(seed, sizes, num_variants):
    """Generate base texts and variants, each edited from a random earlier version so that similar pairs form chains."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [random_text(rng.random(), size, 40).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 40)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(2)] = [
                    word(rng.randrange(60))
                ] * rng.randrange(2)
            variants.append(words)
        texts += map(" ".join, variants)
    return texts


@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (2, 8), (1, 3, 9)])
@pytest.mark.parametrize(
    ("width", "threshold"), [(1, 0.8), (2, 0.3), (4, 0.85), (3, 1.0)]
)
def test_similar_sets_always_share_a_signature(class_limits, width, threshold):
    texts = generate_near_duplicates(width, [1, 2, 4, 6, 9, 17, 33, 66, 130], 15)
    shingles = Shingles.of(Texts.of(pa.array(texts)), width)
    assert shingles.sizes.tolist() == [len(shingle_set(text, width)) for text in texts]
    counts = Counter(shingles.hashes.tolist())
    frequencies = np.array([counts[shingle] for shingle in shingles.hashes.tolist()])
    signatures, sizes = PrefixScheme(Fraction(str(threshold)), class_limits).signatures(
        shingles, frequencies
    )
    signature_sets = [
        set(doc_signatures.tolist())
        for doc_signatures in np.split(signatures, np.cumsum(sizes))
    ]
    assert all(
        signature_sets[a] & signature_sets[b]
        for a, b in find_similar_pairs(texts, width, threshold)
    )


def test_combining_frequent_shingles_reduces_candidate_pairs():
    shingles = Shingles.of(
        Texts.of(pa.array([random_text(seed, 14, 100) for seed in range(300)])), 1
    )

    def count_candidates(class_limits):
        scheme = PrefixScheme(Fraction(4, 5), class_limits)
        signatures, sizes = scheme.signatures(
            shingles, np.full(len(shingles.hashes), 40)
        )
        signature_sets = [
            set(doc_signatures.tolist())
            for doc_signatures in np.split(signatures, np.cumsum(sizes))
        ]
        return sum(bool(a & b) for a, b in combinations(signature_sets, 2))

    assert (
        count_candidates(())
        > 2 * count_candidates((8,))
        > 4 * count_candidates((8, 16))
    )


def build_corpus():
    texts = [
        *generate_near_duplicates(7, [3, 12, 50, 120], 20),
        "One  TWO\tthree",
        "one two three",
        "É",
        "é",
        "a b",
        "",
        "",
    ]
    texts += [" ".join(map(word, range(500, 500 + size))) for size in (20, 23, 27)]
    ids = random.Random(1).sample(range(1000), len(texts))
    return [*zip(ids, texts), *edge_case_rows(), (None, "one two three")]


def test_components_match_brute_force(spark):
    components_df = JaccardJoin(4, 0.85, class_limits=(2, 6), cell_texts=4).components(
        documents(spark, build_corpus())
    )
    assert row_multiset(components_df) == row_multiset(
        brute_force_clusters(build_corpus(), 4, 0.85)
    )


def test_salting_skewed_signatures_preserves_components(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("tillhouse.operators.joins.MIN_SHARE_ROWS", 2)
    rows = list(enumerate(generate_near_duplicates(3, [60, 120], 40)))
    components_df = JaccardJoin(4, 0.85, cell_texts=2).components(
        documents(spark, rows)
    )
    assert row_multiset(components_df) == row_multiset(
        brute_force_clusters(rows, 4, 0.85)
    )


def test_full_corpus_is_scanned_only_for_counts_and_signatures(
    spark, writes, no_broadcasts
):
    rows = [
        (1, random_text(1, 200)),
        (2, random_text(1, 201)),
        (3, random_text(2, 200)),
        *edge_case_rows(),
    ]
    components_df = JaccardJoin(4, 0.85).components(documents(spark, rows))
    assert row_multiset(components_df) == row_multiset(
        brute_force_clusters(rows, 4, 0.85)
    )
    plans = "".join(write.sparkPlan().toString() for write in writes)
    text_scans = re.findall(r"FileScan parquet \[[^]]*\btext#.*", plans)
    assert sum("isnotnull(text#" not in scan for scan in text_scans) == 2


def test_links_match_brute_force(spark):
    texts = list(dict.fromkeys(generate_near_duplicates(9, [10, 60, 100], 20)))
    links_df = JaccardJoin(3, 0.7, class_limits=(2, 6), cell_texts=5).links(
        documents(spark, enumerate(texts))
    )
    assert row_multiset(links_df) == row_multiset(
        (a, b, float(similarity))
        for (a, b), similarity in find_similar_pairs(texts, 3, 0.7).items()
    )


def test_deduplicate_keeps_one_row_per_cluster_with_all_columns(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, random_text(2, 50)),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == row_multiset(
        {rows[1], *rows[4:]}
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_components_match_brute_force_on_sample_data(spark, small):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(small / "documents.parquet").to_pylist()
    ]
    assert row_multiset(jaccard_components(spark, small)) == row_multiset(
        brute_force_clusters(rows, 4, 0.85)
    )


def test_connected_components_map_chain_and_star_nodes_to_minimum_id(spark):
    chain = random.Random(2).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 600)), (7, 7)]
    with Workspace(spark) as workspace:
        roots = dict(
            connected_components(
                literal_table(spark, edges, "a long, b long"), workspace
            ).collect()
        )
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )

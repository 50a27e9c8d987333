"""PII patterns match a regex reference, and the skip-chain CRF detects entities that depend on distant mentions.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.rows import row_multiset, documents, edge_case_rows, random_text
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import read_table
from tillhouse.llm.pii import Tagger, find_personal_data, redact, train_tagger
from tillhouse.llm.pii.crf import Graph, SkipChainCrf
from tillhouse.llm.pii.examples import generate_synthetic_examples
from tillhouse.llm.pii.patterns import PII_KINDS
from tillhouse.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + position % 2))))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_entities(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.spans(Texts.of(pa.array([text])))[0]
    ]


@pytest.fixture(scope="module")
def tagger(spark, small):
    return train_tagger(read_table(spark, small, "documents"))


def test_tagger_preserves_all_pattern_spans(tagger):
    fragments = [
        "a",
        "é🙂",
        "@",
        "b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "\n",
    ]
    fragments += ["Dr. X", "4111 1111-1111 1111", "+1 (974) 555-3436", "x@y.z", "”"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 25))
        for seed in range(4000)
    ]
    predicted_spans = tagger.spans(Texts.of(pa.array(texts)))
    assert [
        [span for span in spans if span.kind in PII_KINDS] for spans in predicted_spans
    ] == list(map(plain_spans, texts))


def test_long_character_runs_take_linear_time(tagger):
    assert extract_entities(
        tagger, "a" * 1_000_000 + " @ " + "7" * 1_000_000 + ".1.1.1 z@z.z"
    ) == [("email", "z@z.z")]


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    filler = f" {random_text(1, 3000)} "
    text = filler.join(
        ["we met Dr. Okafor in Lisbon", "then Okafor left Lisbon", "and OKAFOR wrote"]
    )
    assert extract_entities(tagger, text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "OKAFOR"),
    ]
    linear_chain_tagger = Tagger(
        replace(
            tagger.crf, pairwise=tagger.crf.pairwise * np.float32([1, 0])[:, None, None]
        )
    )
    assert len(extract_entities(linear_chain_tagger, text)) <= 1
    assert extract_entities(tagger, text.replace("Dr. ", "")) == []


def test_detects_partial_mentions_of_phone_numbers_and_emails(tagger):
    text = "on +1 (974) 555-3436 or as jroe.42@example.com then try 974.555.3436 not 974.555.9999 and ask jroe.42 there"
    assert extract_entities(tagger, text)[2:] == [
        ("phone_like", "974.555.3436"),
        ("email_like", "jroe.42"),
    ]


def test_name_precision_and_recall_on_held_out_examples(tagger):
    background_texts = [random_text(seed, 80).replace("é", "e") for seed in range(50)]
    examples = list(generate_synthetic_examples(background_texts, 200, seed=99))
    predicted_spans = tagger.spans(Texts.of(pa.array([text for text, _ in examples])))
    predicted_names, expected_names = (
        {
            (doc_index, *span)
            for doc_index, spans in enumerate(spans_by_doc)
            for span in spans
            if span.kind == "name"
        }
        for spans_by_doc in (predicted_spans, [spans for _, spans in examples])
    )
    assert len(predicted_names & expected_names) > 0.9 * max(
        len(predicted_names), len(expected_names)
    )


def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles():
    rng = np.random.default_rng(1)
    crf = SkipChainCrf(
        rng.normal(size=(3, 5)).astype("f"),
        rng.normal(size=(2, 3, 3), scale=0.6).astype("f"),
    )
    chain_edges = [(0, 1), (1, 2), (3, 4)]
    for skip_edges, tolerance in (([(0, 3)], 1e-5), ([(0, 3), (2, 4)], 0.02)):
        exact_weights = np.zeros((3, 5))
        for labels in product(range(3), repeat=5):
            edge_potentials = zip(crf.pairwise, (chain_edges, skip_edges))
            pairwise_scores = [
                potentials[labels[a], labels[b]]
                for potentials, edges in edge_potentials
                for a, b in edges
            ]
            exact_weights[labels, range(5)] += np.exp(
                crf.unary[labels, range(5)].sum() + sum(pairwise_scores)
            )
        graph = Graph(
            np.arange(5)[None], np.array(chain_edges).T, np.array(skip_edges).T
        )
        assert (
            np.abs(
                crf.marginals(graph) - exact_weights / exact_weights.sum(axis=0)
            ).max()
            < tolerance
        )


def test_redaction_masks_pii_and_preserves_edge_case_rows(spark, tagger):
    docs_df = documents(
        spark, [(1, "é mail a@b.cd or +1.22.133.44 55 now"), *edge_case_rows()]
    )
    redacted_df = redact(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert row_multiset(redacted_df, "doc_id", "text") == row_multiset(
        [(1, "é mail [EMAIL] or [PHONE] now"), *edge_case_rows()]
    )
    assert row_multiset(
        find_personal_data(docs_df, tagger).selectExpr("size(spans)")
    ) == row_multiset([(3,), *[(0,)] * len(edge_case_rows())])


def test_tagger_trains_on_empty_corpus(spark):
    tagger = train_tagger(documents(spark, []), examples=150)
    assert extract_entities(tagger, "ask Mrs. Quill") == [("name", "Quill")]
    assert find_personal_data(documents(spark, []), tagger).collect() == []


def test_sample_report_matches_reference_and_flags_no_clean_documents(spark, medium):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(medium / "documents.parquet").to_pylist()
    }
    rows = personal_data(spark, medium).collect()
    assert len(rows) == len(texts_by_id)
    for row in rows:
        spans = plain_spans(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)

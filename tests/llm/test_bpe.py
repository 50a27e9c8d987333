"""Test that BPE encoding matches the tokenizers library for any split point and that decoding restores the text."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.rows import row_multiset, documents, edge_case_rows
from tillhouse.llm import bpe
from tillhouse.llm.queries import bpe_round_trip
from tillhouse.llm.vocabulary import Vocabulary, broadcast_vocabulary
from tillhouse.sources.literals import literal_table

# Synthetic fragments that cover edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *[
        "a",
        "the",
        "Some",
        "thing",
        "s",
        "ll",
        "re",
        "7",
        "2024",
        "'",
        "'s",
        "'ll",
        "!",
        "...",
        ",",
        "-",
        "<|",
        "|>",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        " ",
        "\u0085",
        " ",
        "　",
        "\x1c",
        "\x00",
    ],
    *[
        "é",
        "ß",
        "日本語",
        "한",
        "🙂",
        "́",
        "<|endoftext|>",
        "a" * 90,
        "=" * 150,
        " " * 70,
        "10" * 60,
    ],
]


def random_edge_case_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary(tokenizer_file.read_text(encoding="utf-8"))


def test_cached_word_encoding_matches_reference_tokenizer(vocabulary, tokenizer):
    texts = [random_edge_case_text(seed, seed % 40) for seed in range(3000)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_merged_encodings_match_reference_at_any_split_point(vocabulary, tokenizer):
    rng = random.Random(1)
    repetitive_texts = [
        "a" * 3001,
        "ab" * 1500 + "a",
        "=" * 9000,
        "🙂" * 700,
        "0" * 4001,
        "'s" * 900,
        "\n" * 1001,
    ]
    for text in [
        *repetitive_texts * 5,
        *(random_edge_case_text(seed, 300) for seed in range(250)),
    ]:
        split_index = rng.randrange(len(text) + 1)
        encodings = (
            vocabulary.encode_one(chunk.encode())
            for chunk in (text[:split_index], text[split_index:])
        )
        assert (
            bpe.merge_encodings(vocabulary, *encodings).tolist()
            == tokenizer.encode(text).ids
        )


def test_encode_decode_round_trips_every_row(spark, tokenizer):
    rows = [
        *((seed, random_edge_case_text(seed, 10 * seed)) for seed in range(25)),
        (30, "x" * 20_001),
        *edge_case_rows(),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), leaf_chars=200))
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert row_multiset(decoded_df, "doc_id", "ids", "text") == row_multiset(expected)


def test_encodes_full_leaf_chunks_of_ascii_and_multibyte_characters(spark, tokenizer):
    text = "a🙂" * bpe.LEAF_CHARS
    assert bpe.encode(documents(spark, [(1, text)])).collect() == [
        (1, tokenizer.encode(text).ids)
    ]


def test_decode_handles_truncated_unknown_and_null_ids(spark, tokenizer):
    truncated_ids = tokenizer.encode("🙂日本").ids[1:]
    rows = [
        (truncated_ids,),
        ([64, 99_999, 50_256],),
        ([64, None, -1],),
        (None,),
        ([],),
    ]
    decoded_df = bpe.decode(literal_table(spark, rows, "ids array<int>"))
    assert [row.text for row in decoded_df.collect()] == [
        tokenizer.decode(truncated_ids),
        "a<|endoftext|>",
        "a",
        "",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(spark, tokenizer_file.with_name("word_bpe_49k.json"))


def test_sample_digests_match_reference_tokenizer(spark, small, tokenizer):
    def compute_digests(doc_id, text):
        ids = np.array(tokenizer.encode(text).ids, "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = pq.read_table(
        small / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert row_multiset(bpe_round_trip(spark, small)) == row_multiset(
        compute_digests(**row) for row in rows
    )

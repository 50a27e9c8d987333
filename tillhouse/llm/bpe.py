"""Divide-and-conquer BPE encoding, and decoding.

Long texts are repeatedly halved at arbitrary character boundaries into short leaves, which are encoded in
parallel. Adjacent halves are merged by re-encoding a window around the boundary, doubling the window until its
outer tokens match those of both halves. Texts therefore need no whitespace or other safe split points.

This match guarantees correctness. A token sequence is the BPE encoding of its text if and only if every adjacent
pair is, and pre-tokenization at any position depends only on a few surrounding characters. Every pair in the
merged sequence comes from the left half, the window or the right half, far from that part's split points.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tillhouse.llm.arrays import Texts, to_list_array, sizes_to_offsets
from tillhouse.llm.corpus import (
    DIGEST_EXPR,
    select_id_and_text,
    configure_arrow_batches,
)
from tillhouse.llm.vocabulary import (
    TokenBytes,
    Vocabulary,
    broadcast_vocabulary,
    read_tokenizer_json,
)

LEAF_CHARS = 16_384

# Pre-tokenization needs at most four characters of context, excluding added tokens.
_CONTEXT_BYTES = 16


def encode(
    docs: DataFrame, tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, matching the tokenizers library with no special tokens added.

    ``tokenizer`` is the path to a byte-level BPE file. Null or empty text produces no ids, and there is no length
    limit. Duplicate rows and rows with a null or duplicate ``doc_id`` are preserved. Other columns are ignored,
    and empty input produces empty output. The result does not depend on ``leaf_chars``.
    """
    configure_arrow_batches(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "ids", Vocabulary.of(vocab_broadcast).encode(batch["text"])
            )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary = Vocabulary.of(vocab_broadcast)
            merged = [
                _merge_leaf_encodings(
                    vocabulary, [ids.values.to_numpy() for ids in row]
                )
                for row in batch["leaves"]
            ]
            ids = to_list_array(
                np.concatenate(merged), np.array([len(row) for row in merged])
            )
            yield batch.drop_columns("leaves").append_column("ids", ids)

    texts = select_id_and_text(docs)
    is_long = expr(f"octet_length(text) > {leaf_chars}")
    short_encoded = texts.where(~is_long).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )
    long_encoded = (
        _split_into_leaves(texts.where(is_long), leaf_chars)
        .mapInArrow(
            encode_batches,
            "doc_id long, digest binary, leaf int, copies long, ids array<int>",
        )
        .groupBy("doc_id", "digest", "copies")
        .agg(expr("sort_array(collect_list(struct(leaf, ids))).ids AS leaves"))
        .drop("digest")
        .mapInArrow(merge_leaves, "doc_id long, copies long, ids array<int>")
        .selectExpr("doc_id", "ids", "explode(sequence(1, copies))")
    )
    return short_encoded.unionByName(long_encoded.select("doc_id", "ids"))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, adding or replacing the ``text`` column.

    Null ids, null lists and out-of-vocabulary ids produce no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    configure_arrow_batches(encoded.sparkSession)
    token_bytes = TokenBytes(read_tokenizer_json(encoded.sparkSession, tokenizer))

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return token_bytes.decode(ids)

    return encoded.withColumn("text", decode_ids(col("ids").cast("array<int>")))


def token_ids_to_bytes(ids_col: str) -> Column:
    """Pack a column of token id lists as little-endian uint32, the format that trainers memory-map."""

    @arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        offsets = 4 * sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return (
            Texts(id_lists.flatten().to_numpy().astype("<u4").view(np.uint8), offsets)
            .to_arrow()
            .cast(pa.binary())
        )

    return pack_ids(ids_col)


def _split_into_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split each text evenly into 2^k leaves and shuffle them. Duplicates are collapsed into a ``copies`` count."""
    leaf_length = f"ceil(length(text) / pow(2, greatest(ceil(log2(length(text) / {leaf_chars})), 0)))"
    # Without a possessive quantifier, Java's regex engine recurses at every switch between BMP and non-BMP characters.
    leaves_expr = (
        f"regexp_extract_all(text, concat('(?s).{{1,', {leaf_length}, '}}+'), 0)"
    )
    return (
        texts.selectExpr("doc_id", f"{DIGEST_EXPR} AS digest", "text")
        .selectExpr("doc_id", "digest", f"posexplode({leaves_expr}) AS (leaf, text)")
        .groupBy("doc_id", "digest", "leaf")
        .agg(expr("count(*) AS copies"), expr("first(text) AS text"))
    )


def _merge_leaf_encodings(
    vocabulary: Vocabulary, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return merge_encodings(
        vocabulary,
        _merge_leaf_encodings(vocabulary, leaves[:mid]),
        _merge_leaf_encodings(vocabulary, leaves[mid:]),
    )


def merge_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation."""

    def splits_character(ids: np.ndarray, index: int) -> bool:
        return (
            index < len(ids)
            and vocabulary.spell(ids[index : index + 1])[0] & 0xC0 == 0x80
        )

    # Every token is at least one byte, so this many tokens extend past the region a split can affect.
    margin = _CONTEXT_BYTES + vocabulary.longest_added + 2
    radius = 2 * margin
    while True:
        start = max(len(left) - radius, 0)
        end = min(radius, len(right))
        while splits_character(left, start):
            start -= 1
        while splits_character(right, end):
            end += 1
        original = np.concatenate([left[start:], right[:end]])
        reencoded = vocabulary.encode_one(vocabulary.spell(original))
        left_matches = start == 0 or np.array_equal(
            reencoded[:margin], original[:margin]
        )
        right_matches = end == len(right) or np.array_equal(
            reencoded[-margin:], original[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], reencoded, right[end:]])
        radius *= 2

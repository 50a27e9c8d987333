"""Hashed binary features per document: words, punctuation sequences and binned text statistics."""

import string

import numpy as np

from tillhouse.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    run_start_mask,
    mix64,
    indices_within_segments,
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_LEVELS = 20
_LONG_WORD = 16


def extract_hashed_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 32-bit feature hashes, concatenated in order, and the feature count per text."""
    results = [_extract_slice_features(chunk) for chunk in texts.slices(1 << 18)]
    return np.concatenate([result[0] for result in results]), np.concatenate(
        [result[1] for result in results]
    )


def _extract_slice_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    lowercased = texts.lowered()
    words = texts.runs(texts.among(_WORD_BYTES))
    punctuation = texts.runs(texts.among(string.punctuation.encode()))
    lines = texts.runs(texts.data != ord("\n"))
    word_rows = texts.owners(words[0])
    word_hashes = lowercased.fingerprints(*words)

    def char_ratio(chars: str) -> np.ndarray:
        return texts.tally(np.flatnonzero(texts.among(chars.encode()))) / np.maximum(
            texts.sizes, 1
        )

    def duplicate_ratio(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        totals = np.bincount(row_ids, minlength=texts.rows)
        return (
            totals - _deduplicate_features(row_ids, hashes, texts.rows)[1]
        ) / np.maximum(totals, 1)

    trigram_hashes = mix64(
        (word_hashes[:-2] * ODD_MULTIPLIER + word_hashes[1:-1]) * ODD_MULTIPLIER
        + word_hashes[2:]
    )
    in_same_row = word_rows[:-2] == word_rows[2:]
    word_bytes = np.bincount(word_rows, words[1] - words[0], texts.rows)
    word_counts = np.maximum(texts.tally(words[0]), 1)
    ratios = [
        char_ratio(string.ascii_uppercase),
        char_ratio(string.punctuation),
        char_ratio(string.digits),
        word_bytes / word_counts / _LONG_WORD,
        np.bincount(
            word_rows,
            ~run_start_mask(word_hashes) & ~run_start_mask(word_rows),
            texts.rows,
        )
        / word_counts,
        duplicate_ratio(word_rows[2:][in_same_row], trigram_hashes[in_same_row]),
        duplicate_ratio(texts.owners(lines[0]), texts.fingerprints(*lines)),
    ]

    row_ids = [word_rows, texts.owners(punctuation[0])]
    hashes = [word_hashes, texts.fingerprints(*punctuation)]
    for ratio_index, ratio in enumerate(ratios):
        # Thermometer encoding: lower levels are set too, so a value outside the training range acts like the nearest.
        level_counts = (np.minimum(ratio, 1) * _LEVELS).astype(np.int64)
        row_ids.append(np.repeat(np.arange(texts.rows), level_counts))
        hashes.append(
            mix64(
                (
                    indices_within_segments(level_counts) + ratio_index * _LEVELS + 1
                ).view(np.uint64)
            )
        )
    return _deduplicate_features(
        np.concatenate(row_ids), np.concatenate(hashes), texts.rows
    )


def _deduplicate_features(
    row_ids: np.ndarray, hashes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_ids << 32 | (hashes >> np.uint64(32)).view(np.int64))
    pairs = pairs[run_start_mask(pairs)]
    return pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=num_rows)

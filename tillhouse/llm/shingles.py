"""Word shingle sets, prefix-filter signatures and exact intersection sizes for a batch of texts."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    indices_within_segments,
    run_lengths,
)

_WHITE_SPACE = b" \t\n\v\f\r"

# Set sizes are bucketed into power-of-two bands. In a band, each frequency class has one group per this many shingles.
_SHINGLES_PER_GROUP = 16
_MATRIX_CELLS = 1 << 22


class Shingles(NamedTuple):
    """The distinct shingles of each text as 64-bit hashes, sorted within each text and concatenated in text order."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "Shingles":
        """Build the shingle sets, lowercasing A to Z and splitting words on ASCII whitespace.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        shingle_sets = []
        for chunk in texts.slices(1 << 18):
            hashes, counts = _hash_shingles(chunk.lowered(), width)
            for text_hashes in np.split(hashes, np.cumsum(counts))[:-1]:
                text_hashes.sort()
                shingle_sets.append(text_hashes[run_start_mask(text_hashes)])
        return cls(
            np.concatenate([np.zeros(0, np.uint64), *shingle_sets]),
            np.array([len(text_hashes) for text_hashes in shingle_sets], np.int64),
        )

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def overlaps(self) -> np.ndarray:
        """Compute the intersection size of each pair of different sets, using blocks of their incidence matrix."""
        order = np.argsort(self.hashes)
        doc_freqs = run_lengths(run_start_mask(self.hashes[order]))
        set_ids = self.owners[order][np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        col_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        offsets = sizes_to_offsets(doc_freqs)
        num_sets = len(self.sizes)
        intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
        block_width = max(_MATRIX_CELLS // num_sets, 1)
        for start in range(0, len(doc_freqs), block_width):
            end = min(start + block_width, len(doc_freqs))
            cells = slice(offsets[start], offsets[end])
            incidence = np.zeros((num_sets, end - start), np.float32)
            incidence[set_ids[cells], col_indices[cells] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return intersection_sizes


def _hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = texts.runs(~texts.among(_WHITE_SPACE))
    word_counts = texts.tally(starts)
    # Zero-pad each text so that one with too few words still fills a shingle.
    padded_hashes = np.zeros(len(starts) + width * texts.rows, np.uint64)
    padded_hashes[np.arange(len(starts)) + width * texts.owners(starts)] = (
        texts.fingerprints(starts, ends)
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = np.repeat(
        sizes_to_offsets(word_counts + width)[:-1], shingle_counts
    ) + indices_within_segments(shingle_counts)
    hashes = padded_hashes[shingle_starts]
    for offset in range(1, width):
        hashes = hashes * ODD_MULTIPLIER + padded_hashes[shingle_starts + offset]
    return mix64(hashes), shingle_counts


@dataclass(frozen=True)
class PrefixScheme:
    """A prefix filter in which any two sets with a Jaccard similarity of at least ``threshold`` share a signature.

    Based on Wang et al., "Local similarity search for unstructured text" (2016). Shingles are ordered by ascending
    document frequency. Those in at most ``class_limits[0]`` texts are signatures on their own; those of the next class
    are combined in pairs, of the next in triples, and so on. To limit the number of combinations, each class is
    hash-partitioned into groups, and shingles are only combined within a group.

    The threshold bounds how many of a set's shingles can be missing from a matching set. If its prefix has ``n``
    shingles from a group of arity ``k`` and none of their combinations is shared, at least ``n - k + 1`` of them are
    mismatches. The prefix is extended until the sum of these counts, its *coverage*, exceeds the bound.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def signatures(
        self, shingles: Shingles, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures, concatenated in set order, and the signature count of each set."""
        set_ids = shingles.owners
        # Shingles unique to one text sort first in its prefix but can never match. Most prefixes contain only these.
        singleton_counts = np.bincount(
            set_ids[frequencies == 1], minlength=len(shingles.sizes)
        )
        required_coverage = (
            shingles.sizes - self.least_overlap(shingles.sizes) + 1 - singleton_counts
        )
        candidates = np.flatnonzero(
            (frequencies > 1) & (required_coverage[set_ids] > 0)
        )
        candidates = candidates[
            np.lexsort((frequencies[candidates], set_ids[candidates]))
        ]

        # A pair is matched in the band of its smaller set, so emit signatures for every band that set could be in.
        max_band = _size_band(shingles.sizes)
        min_band = _size_band(self.least_overlap(shingles.sizes))
        signature_set_ids = [np.zeros(0, np.int64)]
        signatures = [np.zeros(0, np.uint64)]
        for band_offset in range(np.max(max_band - min_band, initial=0) + 1):
            selected = candidates[
                (max_band - band_offset >= min_band)[set_ids[candidates]]
            ]
            bands = max_band[set_ids[selected]] - band_offset
            for result in self._sign(
                set_ids[selected],
                shingles.hashes[selected],
                frequencies[selected],
                bands,
                required_coverage,
            ):
                signature_set_ids.append(result[0])
                signatures.append(result[1])
        signature_set_ids = np.concatenate(signature_set_ids)
        return np.concatenate(signatures)[np.argsort(signature_set_ids)], np.bincount(
            signature_set_ids, minlength=len(shingles.sizes)
        )

    def _sign(
        self,
        set_ids: np.ndarray,
        hashes: np.ndarray,
        frequencies: np.ndarray,
        bands: np.ndarray,
        required_coverage: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the set ids and signatures for each arity. Each set's shingles must be in the global sort order."""
        num_groups = np.maximum((1 << bands) // _SHINGLES_PER_GROUP, 1)
        arities = np.ones(len(hashes), np.int64)
        for arity, limit in enumerate(self.class_limits, start=2):
            # The smallest set in the band must still be able to reach its required coverage.
            is_feasible = num_groups * arity * (arity - 1) // 2 < self.least_overlap(
                1 << bands
            )
            arities[(frequencies > limit) & is_feasible] = arity

        group_ids = (hashes % num_groups.view(np.uint64)).view(np.int64)
        order = np.lexsort((group_ids, arities, set_ids))
        rank_in_group = indices_within_segments(
            run_lengths(
                run_start_mask(set_ids[order])
                | run_start_mask(arities[order])
                | run_start_mask(group_ids[order])
            )
        )
        adds_coverage = np.empty(len(order), bool)
        adds_coverage[order] = rank_in_group >= arities[order] - 1
        coverage = np.cumsum(adds_coverage) - adds_coverage
        coverage -= np.repeat(
            coverage[run_start_mask(set_ids)], run_lengths(run_start_mask(set_ids))
        )

        # Enumerate combinations by extending each prefix shingle with earlier shingles from its group.
        results = []
        positions = np.flatnonzero((coverage < required_coverage[set_ids])[order])
        signatures = mix64(
            hashes[order[positions]] + bands[order[positions]].view(np.uint64)
        )
        while len(positions):
            is_complete = arities[order[positions]] == len(results) + 1
            results.append(
                (set_ids[order[positions[is_complete]]], signatures[is_complete])
            )
            extension_counts = rank_in_group[positions[~is_complete]]
            positions = (
                np.repeat(positions[~is_complete], extension_counts)
                - 1
                - indices_within_segments(extension_counts)
            )
            signatures = mix64(
                np.repeat(signatures[~is_complete], extension_counts)
                + hashes[order[positions]]
            )
        return results


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1

"""Build the CRF graph for a batch of texts and decode the predicted labels into spans.

Only tokens that are capitalized or contain a digit or an at sign become nodes. All other tokens are treated as
non-PII, which breaks the chain at those tokens and reduces the work to about an eighth.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import Texts, run_start_mask, sizes_to_offsets, run_lengths
from tillhouse.llm.pii.crf import Graph, SkipChainCrf
from tillhouse.llm.pii.patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    find_pattern_spans,
)

LABELS = ("other", *PII_KINDS, "name")
# Spans detected only by the CRF get their own kinds to distinguish them from regex matches.
MODEL_PII_KINDS = (*(f"{kind}_like" for kind in PII_KINDS), "name")

# Cue words that may precede PII. The model learns which label each group predicts, and with which punctuation.
# Words in the last group only propagate the preceding cue, as in "name is".
CUES = (
    "mr mrs ms dr prof mme sr sra",
    "dear herr frau monsieur madame señor señora",
    "name named signed regards sincerely",
    "tel phone mobile fax call",
    "card visa mastercard",
    "username login",
    "is me number",
)

_CORE_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_CONNECTOR_BYTES = b"._%+-@"
_GAP_BYTES = b" .:,\n()+"
_CAPITALS = [
    int.from_bytes(chr(code_point).encode())
    for code_point in range(0x800)
    if chr(code_point).isupper()
]
_SIMILAR_DIGITS = 7

# Feature templates for `_CandidateTokens.graph`. Each is a mask of the feature values that may be evidence of PII.
_IS_PII_CUE = np.isin(np.arange(len(CUES) + 1), range(1, len(CUES)))
_FEATURE_TEMPLATES = (
    np.zeros((64, 2), bool),
    np.zeros(len(CUES) + 1, bool),
    np.arange(len(LABELS)) > 0,
    np.tile(_IS_PII_CUE, (2, len(_GAP_BYTES) + 1, 1)),
    np.tile(_IS_PII_CUE, (2, len(_GAP_BYTES) + 1, 1)),
    np.tile(_IS_PII_CUE, (2, 2, 1)),
)


@dataclass(frozen=True)
class Tagger:
    """PII tagger that combines regex patterns with a trained CRF."""

    crf: SkipChainCrf

    @classmethod
    def fit(cls, examples: Sequence[tuple[bytes, Sequence[Span]]]) -> "Tagger":
        """Train on UTF-8 texts annotated with byte-offset spans of :data:`LABELS`. Regex matches also count as labels."""
        nodes = _CandidateTokens(
            Texts.of(pa.array([text for text, _ in examples], pa.binary()))
        )
        annotated_labels = nodes.labels_under(
            dict(enumerate(spans for _, spans in examples))
        )
        true_labels = np.where(nodes.detected > 0, nodes.detected, annotated_labels)
        is_evidence = np.concatenate(
            [template.ravel() for template in _FEATURE_TEMPLATES]
        )
        return cls(
            SkipChainCrf.fit(nodes.graph(), true_labels, len(LABELS), is_evidence)
        )

    def spans(self, texts: Texts, min_probability: float = 0.7) -> list[list[Span]]:
        """Return each text's spans in code points, sorted by start, then kind. CRF spans never overlap regex spans."""
        results = []
        for batch in texts.slices(1 << 18):
            nodes = _CandidateTokens(batch)
            graph = nodes.graph()
            marginals = self.crf.marginals(graph)
            labels = (
                marginals.argmax(axis=0)
                * (marginals.max(axis=0) >= min_probability)
                * (nodes.detected == 0)
            )
            spans_by_row = nodes.with_spans_of(labels, graph.chain)
            results += [
                (
                    _to_code_point_spans(batch, row, spans_by_row[row])
                    if row in spans_by_row
                    else []
                )
                for row in range(batch.rows)
            ]
        return results


class _CandidateTokens:
    """The tokens in a batch that could be PII, which form the nodes of the CRF graph."""

    def __init__(self, texts: Texts):
        self._texts = texts
        self._lowered = texts.lowered()
        self._token_starts, self._token_ends = _tokens(texts)
        self._token_owners = texts.owners(self._token_starts)
        digit_or_at_offsets = np.flatnonzero(texts.among(string.digits.encode() + b"@"))
        has_digit_or_at = np.searchsorted(
            digit_or_at_offsets, self._token_ends
        ) > np.searchsorted(digit_or_at_offsets, self._token_starts)
        self._tokens = np.flatnonzero(
            has_digit_or_at | _is_capital(texts.data, self._token_starts)
        )
        self._coded = np.flatnonzero(has_digit_or_at[self._tokens])
        self._starts, self._ends = (
            self._token_starts[self._tokens],
            self._token_ends[self._tokens],
        )
        self._owners = self._token_owners[self._tokens]
        self._matches = {
            row: find_pattern_spans(
                texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes()
            )
            for row in np.flatnonzero(texts.tally(digit_or_at_offsets)).tolist()
        }
        self.detected = self.labels_under(self._matches)

    def labels_under(self, spans_by_row: dict[int, Sequence[Span]]) -> np.ndarray:
        """Return the label of an overlapping span for each node, or 0 if there is none."""
        labels = np.zeros(len(self._tokens), np.int64)
        for row, spans in spans_by_row.items():
            for kind, start, end in spans:
                first_node = np.searchsorted(
                    self._ends, self._texts.offsets[row] + start, "right"
                )
                labels[
                    first_node : np.searchsorted(
                        self._starts, self._texts.offsets[row] + end
                    )
                ] = LABELS.index(kind)
        return labels

    def graph(self) -> Graph:
        keys, shapes = self._keys_and_shapes()
        chain_edges = self._chain_edges()
        is_word = shapes < 2
        separators = self._gaps()
        cues = self._cues(back=1)
        # Propagate cues one step along the chain so a last name inherits the cue preceding the first name.
        inherited_context = np.zeros((2, len(keys)), np.int64)
        inherited_context[:, chain_edges[1]] = (
            separators[chain_edges[0]],
            cues[chain_edges[0]],
        )
        cues_two_back = self._cues(back=2)
        skip_edges, is_repeat = self._skip_edges(
            keys,
            4 * (self.detected > 0)
            + 2 * _IS_PII_CUE[cues]
            + _IS_PII_CUE[cues_two_back],
        )
        values = [
            (shapes, is_repeat),
            (self._cues(back=0),),
            (self.detected,),
            (is_word, separators, cues),
            (is_word, *inherited_context),
            (is_word, cues == len(CUES), cues_two_back),
        ]
        offsets = sizes_to_offsets([template.size for template in _FEATURE_TEMPLATES])
        features = [
            offset + np.ravel_multi_index(value, t.shape)
            for offset, value, t in zip(offsets, values, _FEATURE_TEMPLATES)
        ]
        return Graph(np.array(features), chain_edges, skip_edges)

    def with_spans_of(
        self, labels: np.ndarray, chain_edges: np.ndarray
    ) -> dict[int, list[Span]]:
        """Return spans by row: the regex matches, plus one span per run of chained nodes with the same PII label."""
        spans_by_row = {
            row: list(spans) for row, spans in self._matches.items() if spans
        }
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[chain_edges[1]] = (
            labels[chain_edges[0]] == labels[chain_edges[1]]
        )
        first_nodes, last_nodes = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (is_continuation[:-1], is_continuation[1:])
        )
        runs = zip(
            self._owners[first_nodes],
            self._starts[first_nodes],
            self._ends[last_nodes],
            labels[first_nodes],
        )
        for row, start, end, label in runs:
            row_offset = self._texts.offsets[row]
            start -= (
                LABELS[label] == "phone"
                and start > row_offset
                and self._texts.data[start - 1] in b"(+"
            )
            spans_by_row.setdefault(row, []).append(
                Span(MODEL_PII_KINDS[label - 1], start - row_offset, end - row_offset)
            )
        return spans_by_row

    def _keys_and_shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's match key and token shape. Keys ignore case, email domains and number formatting."""
        keys = self._lowered.fingerprints(self._starts, self._ends)
        shapes = (
            self._texts.data[self._ends - 1] != self._lowered.data[self._ends - 1]
        ).astype(np.int64)
        for node in self._coded.tolist():
            token = self._lowered.data[self._starts[node] : self._ends[node]].tobytes()
            local_part = token.partition(b"@")[0]
            digits = extract_digits(local_part)
            keys[node] = zlib.crc32(
                digits[-_SIMILAR_DIGITS:]
                if len(digits) >= _SIMILAR_DIGITS
                else local_part
            )
            shape_flags = (
                4 * token.islower() + 2 * (b"." in token) + (local_part != token)
            )
            shapes[node] = 8 * (min(len(digits) // 3, 6) + 1) + shape_flags
        return keys, shapes

    def _chain_edges(self) -> np.ndarray:
        """Connect adjacent nodes separated by a single space, or by the parenthesis and space after an area code."""
        gap_lengths = self._starts[1:] - self._ends[:-1]
        separators = self._texts.data[self._ends[:-1]]
        is_adjacent = ((gap_lengths == 1) & (separators == ord(" "))) | (
            (gap_lengths <= 2) & (separators == ord(")"))
        )
        left = np.flatnonzero(is_adjacent & ~run_start_mask(self._owners)[1:])
        return np.array([left, left + 1])

    def _skip_edges(
        self, keys: np.ndarray, evidence_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Connect each mention to the previous and first mentions of its key. Return the edges and a repeat mask.

        This adds at most two edges per mention while keeping all mentions within two hops. Cycles amplify the first
        mention's beliefs, so the mention with the highest evidence score is ordered first.
        """
        order = np.lexsort((-evidence_scores, keys, self._owners))
        is_group_start = run_start_mask(keys[order]) | run_start_mask(
            self._owners[order]
        )
        repeats = np.flatnonzero(~is_group_start)
        later_repeats = repeats[~is_group_start[repeats - 1]]
        first_mentions = np.repeat(order[is_group_start], run_lengths(is_group_start))
        is_repeat = np.zeros(len(keys), bool)
        is_repeat[order[repeats]] = True
        return (
            np.hstack(
                [
                    [order[repeats - 1], order[repeats]],
                    [first_mentions[later_repeats], order[later_repeats]],
                ]
            ),
            is_repeat,
        )

    def _before(self, back: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the token ``back`` positions before each node, and whether it exists in the same text."""
        token_indices = np.maximum(self._tokens - back, 0)
        return token_indices, (self._tokens >= back) & (
            self._token_owners[token_indices] == self._owners
        )

    def _gaps(self) -> np.ndarray:
        token_indices, exists = self._before(1)
        separator_ids = np.zeros(256, np.int64)
        separator_ids[list(_GAP_BYTES)] = np.arange(len(_GAP_BYTES)) + 1
        return (
            separator_ids[self._texts.data[self._token_ends[token_indices] * exists]]
            * exists
        )

    def _cues(self, back: int) -> np.ndarray:
        token_indices, exists = self._before(back)
        fingerprints = self._lowered.fingerprints(
            self._token_starts[token_indices], self._token_ends[token_indices]
        )
        cue_indices = np.searchsorted(_CUE_PRINTS, fingerprints) % len(_CUE_PRINTS)
        return _CUE_GROUPS[cue_indices] * (
            exists & (_CUE_PRINTS[cue_indices] == fingerprints)
        )


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into alphanumeric runs, optionally joined by single connector characters such as a dot or hyphen."""
    is_word_byte = texts.among(_CORE_BYTES).copy()
    # Exclude typographic quotes, dashes and spaces, which are three-byte UTF-8 sequences starting with 0xE2.
    punctuation_starts = np.flatnonzero(texts.data == 0xE2)
    is_word_byte[punctuation_starts[:, None] + np.arange(3)] = False
    is_connector = np.zeros(len(is_word_byte) + 1, bool)
    is_connector[1:-2] = (
        texts.among(_CONNECTOR_BYTES)[1:-1] & is_word_byte[:-2] & is_word_byte[2:]
    )
    is_connector[texts.offsets] = is_connector[texts.offsets - 1] = False
    return texts.runs(is_word_byte | is_connector[:-1])


def _is_capital(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    first_byte = data[starts].astype(np.int32)
    second_byte = data[np.minimum(starts + 1, len(data) - 1)]
    return np.isin(
        np.where(first_byte < 0x80, first_byte, first_byte << 8 | second_byte),
        _CAPITALS,
        kind="table",
    )


def _to_code_point_spans(texts: Texts, row: int, spans: list[Span]) -> list[Span]:
    data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
    boundaries = sorted(
        {0, *(span.start for span in spans), *(span.end for span in spans)}
    )
    code_point_counts = (
        np.count_nonzero(data[start:end] & 0xC0 != 0x80)
        for start, end in pairwise(boundaries)
    )
    byte_to_code_point = dict(
        zip(boundaries, np.cumsum([0, *code_point_counts]).tolist())
    )
    converted_spans = [
        Span(kind, byte_to_code_point[start], byte_to_code_point[end])
        for kind, start, end in spans
    ]
    return sorted(
        converted_spans,
        key=lambda span: (span.start, (*PII_KINDS, *MODEL_PII_KINDS).index(span.kind)),
    )


def _build_cue_lookup() -> tuple[np.ndarray, np.ndarray]:
    group_by_word = {
        word: group_id
        for group_id, words in enumerate(CUES, start=1)
        for word in words.split()
    }
    words = Texts.of(pa.array(list(group_by_word)))
    fingerprints = words.fingerprints(words.offsets[:-1], words.offsets[1:])
    return (
        np.sort(fingerprints),
        np.array(list(group_by_word.values()))[np.argsort(fingerprints)],
    )


_CUE_PRINTS, _CUE_GROUPS = _build_cue_lookup()

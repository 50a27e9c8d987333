"""Blockwise suffix sorting with a difference cover, for the text held by a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes that start at a
cover position (6 of every 31) are ranked up front. For any two suffixes, some shift below 31 moves both onto the
cover. A comparison therefore reads at most 32 bytes and two ranks regardless of repeat length, and suffixes can be
sorted one bucket at a time without holding the full suffix array in memory.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import run_start_mask, sliding_uint64, run_lengths

# A perfect difference set: every residue modulo the period is the difference of two cover elements.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

SUFFIXES_PER_BUCKET = 1 << 15

_COVER_MASK = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_COVER_INDICES = np.cumsum(_COVER_MASK[:PERIOD]) - 1
_SHIFTS = np.array(
    [
        [
            np.argmax(_COVER_MASK[a : a + PERIOD] & _COVER_MASK[b : b + PERIOD])
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)


class _SortState:
    """Partially sorted suffixes. ``begins`` marks the first suffix of each group that compares equal so far."""

    def __init__(self, suffixes: np.ndarray):
        self.order = suffixes.copy()
        self.begins = np.arange(len(suffixes)) == 0
        self.tied = np.arange(len(suffixes))

    def tied_groups(self) -> np.ndarray:
        """Return the group index of each tied position, counting only groups that still have ties."""
        return (np.cumsum(self.begins[self.tied]) - 1).view(np.uint64)

    def refine(self, keys: np.ndarray) -> None:
        """Sort the tied positions by ``keys``, whose high bits must be :meth:`tied_groups`."""
        sort_indices = np.argsort(keys)
        self.order[self.tied] = self.order[self.tied][sort_indices]
        self.begins[self.tied] = is_group_start = run_start_mask(keys[sort_indices])
        self.tied = self.tied[~(is_group_start & np.append(is_group_start[1:], True))]


class SuffixSorter:
    """Sorts any subset of the suffixes of ``data``. Only the text and the cover sample ranks stay in memory."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._words = sliding_uint64(data, beyond=PERIOD)
        period_starts = np.arange(0, self._size, PERIOD)
        sample = (period_starts[:, None] + np.array(DIFFERENCE_COVER)).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        self._rank_sample(sample[sample < self._size])

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the sorted suffixes one bucket at a time. Suffixes with the same 8-byte prefix share a bucket."""
        num_buckets = len(suffixes) // bucket_size + 1
        sample_keys = np.sort(self._bytes_at(suffixes[:: max(bucket_size // 64, 1)]))
        splitters = np.unique(
            sample_keys[len(sample_keys) * np.arange(1, num_buckets) // num_buckets]
        )
        chunks = (
            np.searchsorted(splitters, self._bytes_at(chunk))
            for chunk in np.array_split(suffixes, num_buckets)
        )
        bucket_ids = np.concatenate(
            [chunk.astype(np.min_scalar_type(num_buckets)) for chunk in chunks]
        )
        for bucket in range(len(splitters) + 1):
            state = self._sort_by_period(suffixes[bucket_ids == bucket])
            self._break_ties(state)
            yield state.order

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the suffix pairs whose first ``length`` bytes match. ``length`` must be at least 8."""
        matches = np.arange(len(left))
        for offset in [length - 8, *range(0, length - 8, 8)]:
            matches = matches[
                self._words[left[matches] + offset]
                == self._words[right[matches] + offset]
            ]
        match_mask = np.zeros(len(left), bool)
        match_mask[matches] = True
        return match_mask

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].byteswap(inplace=True)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return sample suffix ranks. Ranks past the end of the text are negative so shorter suffixes sort first."""
        in_bounds = positions < self._size
        return np.where(
            in_bounds,
            self._ranks[_sample_index(positions * in_bounds)],
            self._size - 1 - positions,
        )

    def _sort_by_period(self, suffixes: np.ndarray) -> _SortState:
        """Sort by the first ``PERIOD`` bytes, packing the group index and as many bytes as fit into each sort key."""
        state, depth = _SortState(suffixes), 0
        while depth < PERIOD and len(state.tied):
            groups = state.tied_groups()
            width = min((64 - int(groups[-1]).bit_length()) // 8, PERIOD - depth)
            next_bytes = self._bytes_at(state.order[state.tied] + depth) >> np.uint64(
                64 - 8 * width
            )
            state.refine(groups << np.uint64(8 * width) | next_bytes)
            depth += width
        return state

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample suffixes by prefix doubling. The sample is closed under shifts by whole periods."""
        state, step = self._sort_by_period(sample), PERIOD
        active = np.arange(len(sample))
        while True:
            self._ranks[_sample_index(state.order[active])] = np.maximum.accumulate(
                active * state.begins[active]
            )
            active = state.tied
            if not len(active):
                return
            next_ranks = self._rank_at(state.order[active] + step) + step
            state.refine(
                state.tied_groups() << np.uint64(34) | next_ranks.view(np.uint64)
            )
            step *= 2

    def _break_ties(self, state: _SortState) -> None:
        """Quicksort all tied groups at once by shifted sample rank, since their first ``PERIOD`` bytes are equal."""
        rng = np.random.default_rng(0)
        while len(state.tied):
            suffixes = state.order[state.tied]
            is_group_start = state.begins[state.tied]
            group_sizes = run_lengths(is_group_start)
            pivots = np.repeat(
                suffixes[np.flatnonzero(is_group_start) + rng.integers(group_sizes)],
                group_sizes,
            )
            shifts = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            comparisons = (
                np.sign(
                    self._rank_at(suffixes + shifts) - self._rank_at(pivots + shifts)
                )
                + 1
            )
            state.refine(
                state.tied_groups() << np.uint64(2) | comparisons.view(np.uint64)
            )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return (
        periods * len(DIFFERENCE_COVER) + _COVER_INDICES[positions - periods * PERIOD]
    )

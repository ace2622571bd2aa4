"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form an LCP (longest common prefix) interval, and the intervals
nest like the nodes of a suffix tree. A single stack-based pass finds them all. An interval's prefix
is right-maximal; it is a maximal repeat if it is also left-diverse, meaning that the bytes
preceding its suffixes are not all equal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemill.llm.batches import expand_counts, slice_by_size

_SUFFIXES_PER_BATCH = 2**12
_OCCURRENCES_PER_BATCH = 2**18


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per occurrence for a batch of maximal repeats."""

    segment: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    # Whether the entry represents the later duplicates of its segment.
    in_copies: np.ndarray
    # Whether the entry is the first occurrence of its repeat.
    earliest: np.ndarray


class EnhancedSuffixArray:
    """Suffix and LCP arrays for segment suffixes of at least ``min_length`` bytes, per bucket.

    Segments within a bucket must be in corpus order. A duplicated segment is passed once and
    flagged in ``has_copies``. Its duplicates are represented by one extra suffix spanning the whole
    segment, because their shorter suffixes have the same preceding bytes as the original's.
    """

    def __init__(
        self,
        segments: list[bytes],
        buckets: np.ndarray,
        has_copies: np.ndarray,
        min_length: int,
    ):
        sizes = np.fromiter(map(len, segments), np.int64)
        width = int(sizes.max())
        padded = (
            np.array(segments, f"S{2 * width}")
            .view(np.uint8)
            .reshape(len(segments), -1)
        )
        segment, offset = expand_counts(sizes - min_length + 1)
        self._n_own = len(segment)
        self._segment = segment = np.concatenate([segment, np.flatnonzero(has_copies)])
        self._offset = offset = np.pad(offset, (0, len(segment) - len(offset)))

        # Size is the last sort key, to distinguish zero padding from actual zero bytes.
        fields = [("bucket", ">u4"), ("text", "u1", (width,)), ("size", ">u4")]
        keys = np.empty(len(segment), fields)
        keys["bucket"], keys["size"] = buckets[segment], sizes[segment] - offset
        keys["text"] = sliding_window_view(padded, width, axis=1)[segment, offset]
        self._suffixes = np.argsort(keys.view(f"V{keys.itemsize}"), kind="stable")
        self._common = _build_lcp_array(keys, self._suffixes, min_length)

        # The byte preceding a segment is unknown here, so use a unique sentinel for each.
        sentinels = -1 - np.arange(len(segment))
        prev_bytes = np.where(offset > 0, padded[segment, offset - 1], sentinels)[
            self._suffixes
        ]
        self._left_changes = np.cumsum(np.diff(prev_bytes, prepend=prev_bytes[0]) != 0)

    def maximal_repeats(self) -> list[tuple[int, int, int]]:
        """Return the left-diverse LCP intervals as (start, exclusive end, repeat length)."""
        repeats = []
        stack = [(0, 0)]
        left_changes = self._left_changes
        candidates = self._worth_scanning()
        for index, lcp in zip(
            candidates.tolist(), self._common[candidates].tolist(), strict=True
        ):
            start = index - 1
            while lcp < stack[-1][0]:
                length, start = stack.pop()
                if left_changes[index - 1] > left_changes[start]:
                    repeats.append((start, index, length))
            if lcp > stack[-1][0]:
                stack.append((lcp, start))
        return repeats

    def occurrences(self) -> Iterator[Occurrences]:
        """Yield all maximal repeat occurrences in bounded batches, never splitting a repeat."""
        starts, ends, lengths = (
            np.array(self.maximal_repeats(), np.int64).reshape(-1, 3).T
        )
        counts = ends - starts
        for batch_slice in slice_by_size(counts, _OCCURRENCES_PER_BATCH):
            repeat_index, occurrence_index = expand_counts(counts[batch_slice])
            suffixes = self._suffixes[
                starts[batch_slice][repeat_index] + occurrence_index
            ]
            earliest = np.minimum.reduceat(
                suffixes, np.flatnonzero(occurrence_index == 0)
            )
            yield Occurrences(
                segment=self._segment[suffixes],
                offset=self._offset[suffixes],
                length=lengths[batch_slice][repeat_index],
                in_copies=suffixes >= self._n_own,
                earliest=suffixes == earliest[repeat_index],
            )

    def _worth_scanning(self) -> np.ndarray:
        """Return the LCP indices inside and at the end of each left-diverse top-level interval.

        Other intervals, such as those inside a longer repeat, cannot contain a left-diverse one.
        """
        bounds = np.flatnonzero(self._common == 0)
        is_left_diverse = (
            self._left_changes[bounds[1:] - 1] > self._left_changes[bounds[:-1]]
        )
        return np.flatnonzero(np.repeat(is_left_diverse, np.diff(bounds))) + 1


def _build_lcp_array(
    keys: np.ndarray, suffixes: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with its predecessor; 0 below ``min_length`` and at both ends."""
    lcp = np.zeros(len(suffixes) + 1, np.int64)
    for start in range(0, len(suffixes), _SUFFIXES_PER_BATCH):
        batch_keys = keys.take(suffixes[start : start + _SUFFIXES_PER_BATCH + 1])
        previous = batch_keys[:-1]
        current = batch_keys[1:]
        mismatches = previous["text"] != current["text"]
        max_lcp = np.minimum(previous["size"], current["size"])
        length = np.where(
            mismatches.any(axis=1),
            np.minimum(mismatches.argmax(axis=1), max_lcp),
            max_lcp,
        )
        is_match = (previous["bucket"] == current["bucket"]) & (length >= min_length)
        lcp[start + 1 : start + len(batch_keys)] = length * is_match
    return lcp

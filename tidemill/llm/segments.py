"""Split texts into overlapping segments so that identical substrings can be grouped together.

A window is any ``length`` consecutive bytes of a text. Its anchor, or minimizer, is the minimum
hash of its ``anchor_length``-byte substrings, so identical windows have the same anchor regardless
of position (Roberts et al., 2004). Adjacent windows usually share an anchor. A segment is a run of
at most ``length`` such windows, and every window belongs to exactly one segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tidemill.llm.batches import is_group_start

_WINDOWS_PER_BATCH = 2**15

_HASH_CONSTANTS = np.random.default_rng(0).integers(0, 2**64, 256 + 64, np.uint64)
_BYTE_HASHES = _HASH_CONSTANTS[:256]
_MULTIPLIERS = _HASH_CONSTANTS[256:] | 1


@dataclass(frozen=True)
class Segmenter:
    """Splits text using windows of ``length`` bytes and anchors of ``anchor_length`` bytes.

    In periodic text such as "ha ha ha", the anchor keeps changing position but not value.
    ``join_runs`` merges these runs into far fewer segments, but identical substrings may then be
    segmented differently.
    """

    length: int
    anchor_length: int
    join_runs: bool

    def cut(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of segments as arrays of anchors, starts, sizes and merged-run flags."""
        data, offset = np.frombuffer(text, np.uint8), 0
        n_windows = len(data) - self.length + 1
        while offset < n_windows:
            chunk = data[offset : offset + _WINDOWS_PER_BATCH + 2 * self.length]
            hashes = _hash_substrings(chunk, self.anchor_length)
            anchor_positions = _sliding_argmin(
                hashes, self.length - self.anchor_length + 1
            )
            starts = np.flatnonzero(is_group_start(anchor_positions))
            anchors = hashes[anchor_positions[starts]].view(np.int64)
            bins = starts // self.anchor_length if self.join_runs else starts
            is_start = np.append(is_group_start(anchors, bins), True)
            first_runs = np.flatnonzero(is_start[:-1])
            bounds = offset + np.append(starts[first_runs], len(anchor_positions))
            if bounds[-1] < n_windows:
                # The last segment may be incomplete, so defer it to the next chunk.
                first_runs, bounds = first_runs[:-1], bounds[:-1]
            sizes = bounds[1:] - bounds[:-1] + self.length - 1
            yield anchors[first_runs], bounds[:-1], sizes, ~is_start[first_runs + 1]
            offset = bounds[-1]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by combining its prefix and suffix hashes."""
    hashes = _BYTE_HASHES.take(data)
    for multiplier, step in zip(_MULTIPLIERS, _doubling_steps(length), strict=False):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, by their upper 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return keys.astype(np.uint32)


def _doubling_steps(length: int) -> list[int]:
    """Return the increments that grow a window from 1 to ``length``, at most doubling each time."""
    return [
        min(2**level, length - 2**level) for level in range((length - 1).bit_length())
    ]

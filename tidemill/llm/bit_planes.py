"""Bit-sliced Hamming distance search that compares 64-bit fingerprints 64 at a time.

Bit plane ``b`` holds bit ``b`` of every fingerprint, so each word covers a block of 64. A query is
compared with a block plane by plane, while bit-sliced counters accumulate all 64 distances at once.
Unrelated fingerprints differ in about half their bits, so most blocks exceed a small radius and are
pruned before half of the planes are read.
"""

from collections.abc import Iterator

import numpy as np

from tidemill.llm.batches import expand_counts, slice_by_size

BITS = 64

_ALL_ONES_MASK = np.uint64(2**BITS - 1)
_COMPARISONS_PER_BATCH = 2**14
_PLANES_BETWEEN_CHECKS = 8


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` within a Hamming ``radius``."""
    planes = _to_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for batch_slice in slice_by_size(n_blocks, _COMPARISONS_PER_BATCH):
        queries, block_offsets = expand_counts(n_blocks[batch_slice])
        queries += batch_slice.start
        blocks = starts[queries] // BITS + block_offsets
        masks = _lane_masks_from(starts[queries], blocks) & ~_lane_masks_from(
            ends[queries], blocks
        )
        matches, lanes = _find_within_radius(
            planes, fingerprints[queries], blocks, masks, radius
        )
        match_idx, lane_idx = np.nonzero(to_bits(lanes))
        yield queries[matches[match_idx]], blocks[matches[match_idx]] * BITS + lane_idx


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    planes = np.packbits(to_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def _lane_masks_from(positions: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return a bitmask per block that selects the lanes at or after the given position."""
    offsets = positions - blocks * BITS
    return np.where(
        offsets < BITS, _ALL_ONES_MASK << offsets.clip(0, BITS - 1).astype(np.uint64), 0
    )


def _find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, block) pairs with a match, and masks of the matching lanes."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(queries), _ALL_ONES_MASK * (bias >> bit & 1))
        for bit in range(width)
    ]
    indices = np.arange(len(queries))

    def get_diff_bits(plane: int) -> np.ndarray:
        return planes[plane, blocks] ^ (queries >> plane & 1) * _ALL_ONES_MASK

    for plane in range(0, BITS, 2):
        counters[0], carry = _carry_save_add(
            counters[0], get_diff_bits(plane), get_diff_bits(plane + 1)
        )
        for bit in range(1, width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        masks = masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(masks)
            indices, queries, blocks, masks = (
                indices[active],
                queries[active],
                blocks[active],
                masks[active],
            )
            counters = [counter[active] for counter in counters]
    return indices, masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and carry bits of ``a + b + c`` for every lane."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c

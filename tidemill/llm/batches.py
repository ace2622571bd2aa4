"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_TEXT_BATCH_BYTES = 2**19


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(is_group_start((np.cumsum(sizes) - sizes) // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_utf8_batches(
    arrays: Iterable[pa.Array], size: int = _TEXT_BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield texts as byte strings, in batches of about ``size`` bytes. Nulls become empty."""
    for array in arrays:
        texts = array.cast(pa.large_binary())
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        for batch_slice in slice_by_size(byte_lengths, size):
            yield [text or b"" for text in texts[batch_slice].to_pylist()]


def iter_text_batches(
    arrays: Iterable[pa.Array], size: int = _TEXT_BATCH_BYTES
) -> Iterator[list[str]]:
    """Decode the batches from :func:`iter_utf8_batches`, replacing invalid UTF-8 with U+FFFD."""
    for texts in iter_utf8_batches(arrays, size):
        yield [text.decode(errors="replace") for text in texts]


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` to about ``target_rows`` rows, without splitting groups."""
    pending_group = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        if pending_group is not None:
            table = pa.concat_tables([pending_group, table]).combine_chunks()
        starts = np.flatnonzero(
            is_group_start(*(table[key].to_numpy() for key in keys))
        )
        for group_slice in slice_by_size(np.diff(starts), target_rows):
            yield table[starts[group_slice.start] : starts[group_slice.stop]]
        pending_group = table[starts[-1] :]
    if pending_group is not None:
        yield pending_group


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first item in each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index by its count, returning the indices and the offsets within each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )

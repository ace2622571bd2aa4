import numpy as np
import pyarrow as pa

from tidemill.llm.batches import (
    expand_counts,
    slice_by_size,
    iter_text_batches,
    rebatch_by_group,
)


def test_slice_by_size_covers_all_items_and_splits_after_limit():
    sizes = np.array([4, 4, 4, 30, 0, 1])
    assert list(slice_by_size(sizes, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert not list(slice_by_size(np.array([], int), 10))


def test_expand_counts_returns_item_and_part_indices():
    item_indices, part_indices = expand_counts(np.array([2, 0, 1]))
    assert (item_indices.tolist(), part_indices.tolist()) == ([0, 0, 2], [0, 1, 0])


def test_rebatch_by_group_keeps_groups_intact_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2, 2], [2], [2, 3, 4, 4])
    ]
    actual = [
        table["key"].to_pylist()
        for table in rebatch_by_group(iter(batches), ["key"], 1)
    ]
    assert actual == [[1], [2, 2, 2, 2], [3], [4, 4]]


def test_iter_text_batches_handles_nulls_and_invalid_utf8():
    # The second value is intentionally invalid UTF-8.
    assert list(iter_text_batches([pa.array([None, b"a\xff"])])) == [["", "a�"]]

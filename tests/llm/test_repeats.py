import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tidemill.llm.repeat_groups import find_repeats
from tidemill.llm.repeats import remove_repeats
from tidemill.llm.segments import Segmenter
from tidemill.llm.suffix_array import EnhancedSuffixArray


def reference_remove_repeats(texts, min_length):
    seen_windows = set()
    for doc_id, text in texts:
        content = text.encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen_windows:
                repeat_mask[start : start + min_length] = b"x" * min_length
            seen_windows.add(content[start : start + min_length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        yield doc_id, spans, bytes(
            byte for offset, byte in enumerate(content) if not repeat_mask[offset]
        )


def generate_texts_with_repeats(count, size):
    """Generate (doc_id, text) rows from slices of shared passages, periodic runs and unique text."""
    rng = random.Random(0)
    passages = [generate_text(seed, size) for seed in range(3)] + [
        "ha " * size,
        "\0" * 3 * size,
    ]

    def sample_fragment():
        passage = rng.choice([*passages, generate_text(rng.random(), size // 4)])
        start = rng.choice([0, rng.randrange(len(passage))])
        return passage[start : start + rng.randint(1, 9) * size]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(5)))
        for _ in range(count)
    ]
    return list(enumerate(texts + texts[:9]))


def collect_repeat_groups(repeats_df):
    groups = defaultdict(list)
    for repeat_id, length, count, doc_id, start in rows(repeats_df):
        groups[repeat_id, length, count].append((doc_id, start))
    assert all(
        count == len(occurrences) for (_, _, count), occurrences in groups.items()
    )
    return sorted(
        (length, occurrences) for (_, length, _), occurrences in groups.items()
    )


@pytest.mark.parametrize(
    ("length", "anchor_length"), [(1, 1), (7, 2), (100, 33), (100, 100)]
)
def test_identical_windows_share_an_anchor_and_each_window_is_in_one_segment(
    length, anchor_length
):
    anchor_by_window = {}
    texts = [
        *(text for _, text in generate_texts_with_repeats(30, 40)),
        generate_text(0, 9_000),
    ]
    for content in map(str.encode, texts):
        covered_starts = []
        for batch in Segmenter(length, anchor_length, join_runs=True).cut(content):
            for anchor, start, size, is_repeating in zip(*batch, strict=True):
                starts = range(start, start + size - length + 1)
                windows = {content[offset : offset + length] for offset in starts}
                assert all(
                    anchor_by_window.setdefault(window, anchor) == anchor
                    for window in windows
                )
                assert len(starts) <= length and (
                    is_repeating or len(windows) == len(starts)
                )
                covered_starts += starts
        assert covered_starts == list(range(len(content) - length + 1))


@pytest.mark.parametrize("seed", range(10))
def test_suffix_array_finds_all_occurrences_of_maximal_repeats(seed):
    rng = random.Random(seed)
    segments = [bytes(rng.choices(b"ab\0", k=rng.randint(3, 25))) for _ in range(8)]
    occurrences = defaultdict(list)
    for segment_id, text in enumerate(segments):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                context = (
                    text[start - 1 : start] or segment_id,
                    text[end : end + 1] or segment_id,
                )
                occurrences[text[start:end]].append(
                    ((segment_id, start, end - start), *context)
                )
    expected = [
        occurrence
        for group in occurrences.values()
        if len({left for _, left, _ in group}) > 1
        and len({right for _, _, right in group}) > 1
        for occurrence, _, _ in group
    ]
    (actual,) = EnhancedSuffixArray(
        segments, np.zeros(8), np.zeros(8, bool), 3
    ).occurrences()
    assert sorted(
        zip(actual.segment, actual.offset, actual.length, strict=True)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("length", "bucket_limit"), [(100, 4_096), (100, 2), (9, 3), (1, 4_096)]
)
def test_removal_matches_reference_even_with_oversized_buckets(
    spark, length, bucket_limit
):
    texts = generate_texts_with_repeats(150, max(length // 2, 4))
    docs_df = create_documents_df(spark, texts[::-1]).repartition(3)
    deduplicated_df = remove_repeats(
        docs_df, min_length=length, bucket_limit=bucket_limit
    )
    assert rows(deduplicated_df, "doc_id", "removed_spans", "kept") == list(
        reference_remove_repeats(texts, length)
    )


@pytest.mark.usefixtures("as_if_large")
def test_removal_handles_very_long_texts_and_min_length_boundary(spark):
    long_text = generate_text(0, 60_000)
    unique_text = "".join(map(str, range(100, 200)))
    texts = [
        long_text,
        f"{long_text[::-1]}{long_text[9:]}",
        "a" * 150_000,
        unique_text,
        unique_text[:99],
        unique_text[99:199],
    ]
    deduplicated_df = remove_repeats(create_documents_df(spark, enumerate(texts)))
    expected = list(reference_remove_repeats(enumerate(texts), 100))
    assert rows(deduplicated_df, "doc_id", "removed_spans", "kept") == expected
    assert [len(retained_bytes) for _, _, retained_bytes in expected[2:]] == [
        1,
        300,
        99,
        0,
    ]


def test_handles_nulls_empty_text_and_duplicate_rows(spark):
    text = generate_text(0, 60)
    docs_df = create_documents_df(
        spark, [(None, text), (4, text), (4, text), (5, None), (6, "")]
    )
    deduplicated_df = remove_repeats(with_conflicting_columns(docs_df, "kept", "place"))
    text_bytes = text.encode()
    expected = [(4, text_bytes), (4, text_bytes), (5, b""), (6, b""), (None, b"")]
    assert rows(deduplicated_df, "doc_id", "kept") == expected
    assert_conflicting_columns_preserved(deduplicated_df)
    groups = collect_repeat_groups(
        find_repeats(with_conflicting_columns(docs_df, "length"))
    )
    assert groups == [(len(text_bytes), [(4, 0), (None, 0)])]


@pytest.mark.parametrize("operator", [remove_repeats, find_repeats])
def test_empty_input_returns_no_rows(spark, operator):
    assert not rows(operator(create_documents_df(spark, [])))


@pytest.mark.parametrize("bucket_limit", [4_096, 1])
def test_all_occurrences_of_a_passage_form_one_group(spark, bucket_limit):
    passage = generate_text(0, 400)
    size = len(passage.encode())
    texts = [
        f"1{passage}2",
        f"33{passage}4{passage}",
        generate_text(1, 400),
        f"1{passage}2",
    ]
    groups = collect_repeat_groups(
        find_repeats(
            create_documents_df(spark, enumerate(texts)), bucket_limit=bucket_limit
        )
    )
    full_text_group = (size + 2, [(0, 0), (3, 0)])
    assert groups == [(size, [(0, 1), (1, 2), (1, size + 3), (3, 1)]), full_text_group]


def test_groups_are_maximal_complete_and_cover_removed_spans(spark):
    texts = generate_texts_with_repeats(40, 8)
    contents = [text.encode() for _, text in texts]
    duplicate_positions = set()
    for length, occurrences in collect_repeat_groups(
        find_repeats(create_documents_df(spark, texts), min_length=20)
    ):
        (doc_id, start), *duplicates = occurrences
        pattern = re.compile(
            b"(?=%b)" % re.escape(contents[doc_id][start : start + length])
        )
        matches = [list(pattern.finditer(content)) for content in contents]
        assert occurrences == [
            (i, match.start())
            for i, doc_matches in enumerate(matches)
            for match in doc_matches
        ]
        assert (
            len({contents[i][offset - 1 : offset] or i for i, offset in occurrences})
            > 1
        )
        assert (
            len({contents[i][offset + length :][:1] or i for i, offset in occurrences})
            > 1
        )
        duplicate_positions |= {
            (i, offset)
            for i, span_start in duplicates
            for offset in range(span_start, span_start + length)
        }
    removed_spans = (
        (i, span)
        for i, spans, _ in reference_remove_repeats(texts, 20)
        for span in spans
    )
    assert duplicate_positions == {
        (i, offset)
        for i, span in removed_spans
        for offset in range(span["start"], span["end"])
    }

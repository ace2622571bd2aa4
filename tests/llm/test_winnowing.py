import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import evaluate, rows
from tidemill.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tidemill.plans.inspection import summarize_plan


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def rolling_hashes(text, k):
    word_hashes = [
        xxh64_intdigest(word.encode(), 42) for word in re.findall(r"\w+", text.lower())
    ]
    rolling_hash = 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[i - k], k) if i >= k else 0)
        )
        if i >= min(k, len(word_hashes)) - 1:
            yield rolling_hash - (rolling_hash >> 63 << 64)


def brute_force_winnow(text, k, window_size):
    hashes = list(rolling_hashes(text, k))
    starts = range(max(len(hashes) - window_size, 0) + 1) if hashes else []
    windows = (range(start, min(start + window_size, len(hashes))) for start in starts)
    selected_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [{"hash": hashes[i], "position": i} for i in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 4), (2, 1)])
def test_winnow_selects_rightmost_minimum_hash_per_window(spark, k, window):
    rng = random.Random(0)
    texts_with_ties = [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    texts = [
        *texts_with_ties,
        "ha " * 30,
        *(generate_text(n, n) for n in range(30)),
        generate_text("long", 60_000),
    ]
    actual = evaluate(spark, lambda text: winnow(text, k, window), texts)
    assert actual == {text: brute_force_winnow(text, k, window) for text in texts}


def test_detects_shared_twelve_word_passage_at_correct_position(spark):
    pairs = [
        (
            generate_text(n, 12),
            f"{generate_text(-n, n)} {generate_text(n, 12)} {generate_text(0, n)}",
        )
        for n in range(1, 60)
    ]
    fingerprints = evaluate(spark, winnow, [text for pair in pairs for text in pair])
    for prefix_length, (passage, text) in enumerate(pairs, 1):
        (entry,) = fingerprints[passage]
        assert {
            "hash": entry["hash"],
            "position": prefix_length + entry["position"],
        } in fingerprints[text]


def test_ignores_case_and_punctuation_and_tokenizes_ideographs_as_words(spark):
    texts = [
        None,
        " !? ",
        "Ünd so, on",
        "ünd  SO\non.",
        "一二三四五六",
        "一 二 三 四 五 六",
    ]
    null, punctuation_only, plain, reformatted, unspaced, spaced = evaluate(
        spark, winnow, texts
    ).values()
    assert (
        null == punctuation_only == []
        and plain == reformatted != []
        and unspaced == spaced
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 600) for seed in range(3))
    query_fingerprint = winnow(F.lit(f"{first} {second}"))
    candidate_texts = [f"{first} {second}", f"{second} {third}", third, None]
    similarities = evaluate(
        spark,
        lambda text: jaccard_similarity(query_fingerprint, winnow(text)),
        candidate_texts,
    )
    assert list(similarities.values()) == [1, pytest.approx(1 / 3, abs=0.05), 0, 0]
    assert evaluate(
        spark, lambda text: jaccard_similarity(winnow(text), winnow(text)), [""]
    ) == {"": 1}


def test_fingerprints_every_row_without_python_workers_or_shuffle(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    result_df = fingerprint_documents(with_conflicting_columns(docs_df, "fingerprint"))
    expected = f"0:{xxh64_intdigest(b'a', 42):X}"
    assert rows(result_df.select(format_fingerprint(F.col("fingerprint")))) == [
        ("",),
        (expected,),
        (expected,),
    ]
    assert_conflicting_columns_preserved(result_df)
    plan_check_df = fingerprint_documents(
        spark.range(1).selectExpr("string(id) AS text")
    )
    assert (
        not uses_python_workers(plan_check_df)
        and not summarize_plan(plan_check_df).shuffles
    )
    assert not rows(fingerprint_documents(create_documents_df(spark, [])))

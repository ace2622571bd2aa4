"""The low-quality texts here are deliberately corrupted test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import evaluate, rows
from tidemill.llm import quality
from tidemill.llm.text_statistics import STATISTICS, text_statistics
from tidemill.sources.formats import from_rows

TEXT_CORRUPTORS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


def example(doc_id):
    text = generate_text(doc_id, 20 + doc_id % 150)
    is_clean = doc_id % 4 > 0
    return (
        doc_id,
        text if is_clean else TEXT_CORRUPTORS[doc_id % 3](text.split()),
        int(is_clean),
    )


def fit_model(spark, texts, labels, **fit_options):
    stats_df = quality.compute_document_statistics(
        create_documents_df(spark, texts).repartition(3)
    )
    labels_df = from_rows(spark, labels, "doc_id bigint, quality int")
    return stats_df, quality.fit_quality_model(stats_df, labels_df, **fit_options)


@pytest.fixture(scope="module")
def trained(spark):
    examples = [example(doc_id) for doc_id in range(400)]
    labels = [(doc_id, label) for doc_id, _, label in examples[:300]]
    edge_case_labels = [(None, 0), (301, None), (302, 7), (999, 0), labels[0]]
    return fit_model(
        spark, [example[:2] for example in examples], labels + edge_case_labels
    )


def test_classifies_held_out_documents(trained):
    stats_df, model = trained
    scores = rows(stats_df.select("doc_id", model.score(F.col("statistics"))))[300:]
    assert all(0 <= score <= 1 for _, score in scores)
    assert [int(score >= 0.3) for _, score in scores] == [
        example(doc_id)[2] for doc_id, _ in scores
    ]


def test_aggregated_normal_equations_give_global_ridge_solution(trained):
    stats_df, model = trained
    design_matrix = model.features(
        pa.array([stats for _, stats in rows(stats_df)[:300]])
    )
    labels = np.array([example(doc_id)[2] for doc_id in range(300)])
    gradient = design_matrix.T @ (design_matrix @ model.weights - labels)
    assert gradient[:-1] == pytest.approx(-0.05 * model.weights[:-1], abs=1e-6)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = quality.FourierFeatures.draw(np.full(3, 2.0), 20_000, 0)(
        pa.array(list(points))
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(2)
    trials = rng.integers(1, 9, 25)
    successes = rng.binomial(trials, np.linspace(0, 1, 25))

    def success_rate(start, end):
        return successes[start : end + 1].sum() / trials[start : end + 1].sum()

    expected = [
        max(
            min(success_rate(start, end) for end in range(i, 25))
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    assert quality.fit_isotonic_regression(successes, trials) == pytest.approx(expected)


def test_statistics_for_short_empty_and_null_text(spark):
    actual = evaluate(spark, text_statistics, [None, "", "Ab ab ab\n7#."])
    assert actual[None] == actual[""] == [0] * len(STATISTICS)
    stats_by_name = dict(zip(STATISTICS, actual["Ab ab ab\n7#."], strict=True))
    assert list(stats_by_name.values())[:5] == [1 / 36] * 5
    assert (stats_by_name["plain_word_share"], stats_by_name["stutter_share"]) == (
        3 / 8,
        1 / 8,
    )


def test_filter_scores_full_text_and_returns_rows_unchanged(spark, trained):
    clean_text = generate_text("good", 90)
    corrupted_with_clean_prefix = (
        f"{clean_text} {TEXT_CORRUPTORS[0](generate_text('bad', 900).split())}"
    )
    texts = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, corrupted_with_clean_prefix),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "statistics"
    )
    filtered_df = quality.filter_by_quality_score(docs_df, trained[1])
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "doc_id") == [
        (1,),
        (1,),
        (None,),
    ]
    assert_conflicting_columns_preserved(filtered_df)


def test_scores_null_empty_and_very_long_texts(spark, trained):
    texts = [None, "", generate_text("long", 300_000)]
    scores = evaluate(
        spark, lambda text: trained[1].score(text_statistics(text)), texts
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_give_constant_score(spark, labels, score):
    stats_df, model = fit_model(
        spark, [(1, "a"), (2, None), (3, generate_text(3, 50))], labels
    )
    assert rows(stats_df.select(model.score(F.col("statistics")))) == [(score,)] * 3


def test_empty_input_returns_no_rows(spark):
    _, model = fit_model(spark, [], [(1, 1)])
    assert not rows(
        quality.filter_by_quality_score(create_documents_df(spark, []), model)
    )

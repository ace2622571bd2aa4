"""Statistics for a ``word`` column. Lengths are in code points; all matching is case-sensitive."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import rounded_quotient
from tidemill.functions.text import is_digits, is_letters, strip_space
from tidemill.operators.reports import (
    unpivot_summary,
    top_labels,
    most_frequent,
    union_with_label,
)
from tidemill.operators.rows import filter_computed, top_k
from tidemill.plans.workspace import materialize


def clean_words(lines: DataFrame) -> DataFrame:
    """Return trimmed, non-empty lines as ``word``, keeping duplicates."""
    words = lines.select(strip_space(F.col("line_text")).alias("word"))
    return filter_computed(words, F.col("word") != "")


def count_word_features(words: DataFrame, affix_length: int = 3) -> DataFrame:
    """Count words by shape, ``prefix`` and ``suffix`` in a single pass, as ``amount``.

    A shape is the ``length`` plus flags for whether the word is all ``digits`` or all ``letters``.
    Each row belongs to one of the three grouping sets and has nulls for the others. Words shorter
    than ``affix_length`` are used in full as both prefix and suffix.
    """
    word = F.col("word")
    shape_columns = ["length", "digits", "letters"]
    features = words.select(
        F.length(word).alias("length"),
        is_digits(word).alias("digits"),
        is_letters(word).alias("letters"),
        F.left(word, F.lit(affix_length)).alias("prefix"),
        F.right(word, F.lit(affix_length)).alias("suffix"),
    )
    grouped = features.groupingSets(
        [shape_columns, ["prefix"], ["suffix"]], *features.columns
    )
    return grouped.agg(F.count("*").alias("amount"))


def summarize_words(feature_counts: DataFrame) -> DataFrame:
    """Compute the total word count, length statistics, and digit-only and letter-only counts."""
    total_length = F.sum(F.col("length") * F.col("amount"))
    return feature_counts.filter(F.col("length").isNotNull()).agg(
        _sum_word_counts().alias("entries"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        rounded_quotient(total_length, _sum_word_counts(), 0, half_even=True).alias(
            "mean_length"
        ),
        _sum_word_counts("digits").alias("digits_only"),
        _sum_word_counts("letters").alias("letters_only"),
    )


def count_words_by_feature(feature_counts: DataFrame, feature: str) -> DataFrame:
    """Return the word count (``amount``) for each non-null value (``label``) of ``feature``."""
    non_null_counts = feature_counts.filter(F.col(feature).isNotNull())
    return non_null_counts.groupBy(F.col(feature).alias("label")).agg(
        _sum_word_counts().alias("amount")
    )


def rank_words_by_length(
    words: DataFrame, order: Literal["longest", "shortest"], k: int = 5
) -> DataFrame:
    """Return the ``k`` longest or shortest words as ``label``, with their length as ``amount``."""
    length_order = {"longest": F.desc, "shortest": F.asc}[order]("amount")
    word_lengths = words.select(
        F.col("word").alias("label"), F.length("word").alias("amount")
    )
    return top_k(word_lengths, k, [length_order, "label"])


def find_palindromes(words: DataFrame) -> DataFrame:
    """Return the rows whose ``word`` is a palindrome."""
    return words.filter(F.col("word") == F.reverse("word"))


def build_password_profile(words: DataFrame, k: int = 5) -> DataFrame:
    """Report password summary statistics and the ``k`` most common lengths, prefixes and suffixes."""
    feature_counts = materialize(count_word_features(words))
    top_k_reports = {
        f"top_{feature}": _cast_label_to_string(
            top_labels(count_words_by_feature(feature_counts, feature), k)
        ).drop("place")
        for feature in ("length", "prefix", "suffix")
    }
    return union_with_label(
        {
            "summary": unpivot_summary(summarize_words(feature_counts), "bigint"),
            **top_k_reports,
        }
    )


def build_dictionary_profile(words: DataFrame, letter: str = "ё") -> DataFrame:
    """Build a profile report for a dictionary.

    Includes the longest and shortest words, the length histogram and mode, the total word count
    and the number of words containing ``letter``.
    """
    word = F.col("word")
    grouped = words.groupBy(
        F.length(word).alias("length"), word.contains(letter).alias("found")
    )
    feature_counts = materialize(grouped.agg(F.count("*").alias("amount")))
    histogram = count_words_by_feature(feature_counts, "length")
    # An unpartitioned window is safe here: there is only one row per distinct length.
    ranked_histogram = histogram.withColumn(
        "place", F.row_number().over(Window.orderBy("label"))
    )
    summary_columns = F.lit(1).alias("place"), F.lit("all").alias("label")
    return union_with_label(
        {
            "longest": rank_words_by_length(words, "longest"),
            "shortest": rank_words_by_length(words, "shortest"),
            "length_histogram": _cast_label_to_string(ranked_histogram),
            "modal_length": _cast_label_to_string(most_frequent(histogram)),
            "word_count": feature_counts.agg(
                *summary_columns, _sum_word_counts().alias("amount")
            ),
            "with_letter": feature_counts.agg(
                *summary_columns, _sum_word_counts("found").alias("amount")
            ),
        }
    )


def _cast_label_to_string(report: DataFrame) -> DataFrame:
    return report.withColumn("label", F.col("label").cast("string"))


def _sum_word_counts(flag_column: str | None = None) -> Column:
    """Return an aggregate that sums word counts, optionally only where ``flag_column`` is true."""
    word_count = (
        F.when(F.col(flag_column), F.col("amount")) if flag_column else F.col("amount")
    )
    return F.coalesce(F.sum(word_count), F.lit(0))

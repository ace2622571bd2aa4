"""Cleaning and reporting transformations for the title catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import rounded_mean
from tidemill.functions.text import split_literal
from tidemill.operators.profiling import summary_stats
from tidemill.operators.reports import pivot_counts, union_with_label
from tidemill.operators.rows import deduplicate, top_k

TITLE_KEY = ("title", "release_year", "catalog_id")
TITLE_TYPES = ("movie", "tv")
_LIST_COLUMNS = ("genres", "available_countries")
_NUMERIC_COLUMNS = ("release_year", "average_rating", "num_votes")


def clean_titles(raw_titles: DataFrame) -> DataFrame:
    """Deduplicate titles, keeping the most-voted row, then drop rows missing a rating or genres."""
    order_by = [
        *map(F.desc_nulls_last, ("num_votes", "average_rating")),
        *map(F.asc_nulls_last, ("title_type", *_LIST_COLUMNS)),
    ]
    normalized = raw_titles.withColumn(
        "average_rating", F.nanvl("average_rating", F.lit(None))
    )
    return (
        deduplicate(normalized, TITLE_KEY, order_by)
        .dropna(subset=["average_rating", "genres"])
        .withColumns({name: split_literal(F.col(name), ", ") for name in _LIST_COLUMNS})
    )


def compute_cleaning_stats(raw_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute summary statistics of the numeric columns for each ``stage`` (raw and clean)."""
    stages = {"raw": raw_titles, "clean": titles}
    return union_with_label(
        {stage: summary_stats(df, _NUMERIC_COLUMNS) for stage, df in stages.items()},
        "stage",
    )


def count_titles_by_year_and_type(titles: DataFrame, k: int = 10) -> DataFrame:
    """Count movies and TV series with a non-null title for each of the ``k`` latest years."""
    counts = pivot_counts(
        titles, "release_year", "title_type", TITLE_TYPES, F.col("title")
    )
    return _get_latest_years(counts, k)


def count_titles_by_genre_and_type(
    titles: DataFrame, k: int = 15, fill: int | None = None
) -> DataFrame:
    """Count movies and TV series for the top ``k`` genres by title count.

    A genre missing either type has a null total and sorts last, unless ``fill`` replaces the nulls.
    """
    counts = pivot_counts(
        _explode_genres(titles), "genre", "title_type", TITLE_TYPES, F.lit(1)
    )
    if fill is not None:
        counts = counts.fillna(fill, list(TITLE_TYPES))
    return top_k(counts, k, [(F.col("movie") + F.col("tv")).desc_nulls_last(), "genre"])


def genre_ratings(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by unweighted mean rating, with their total votes."""
    total_votes = F.sum("num_votes").alias("total_votes")
    genre_stats = (
        _explode_genres(titles).groupBy("genre").agg(_mean_rating(), total_votes)
    )
    return top_k(genre_stats, k, [F.desc("mean_rating"), "genre"])


def yearly_output(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the title count and mean rating for each of the ``k`` latest years."""
    yearly_stats = titles.groupBy("release_year").agg(
        F.count("*").alias("total_titles"), _mean_rating()
    )
    return _get_latest_years(yearly_stats, k)


def yearly_growth(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` years by growth in title count since the previous year with data."""
    # The unpartitioned window is safe: it has only one row per year.
    previous_count = F.lag("title_count").over(
        Window.orderBy(F.asc_nulls_first("release_year"))
    )
    yearly_stats = (
        titles.groupBy("release_year")
        .agg(F.count("*").alias("title_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("growth", F.col("title_count") - F.col("previous_count"))
    )
    return top_k(
        yearly_stats,
        k,
        [F.desc_nulls_last("growth"), F.desc_nulls_last("release_year")],
    )


def hidden_gems(
    titles: DataFrame, min_votes: int = 300, max_votes: int = 10_000, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated titles with a vote count strictly between the bounds."""
    in_vote_range = (F.col("num_votes") > min_votes) & (F.col("num_votes") < max_votes)
    order_by = [F.desc("average_rating"), *map(F.asc_nulls_last, TITLE_KEY)]
    return top_k(titles.filter(in_vote_range).drop(*_LIST_COLUMNS), k, order_by)


def _explode_genres(titles: DataFrame) -> DataFrame:
    return titles.withColumn("genre", F.explode_outer("genres"))


def _mean_rating() -> Column:
    return rounded_mean(F.col("average_rating"), 2).alias("mean_rating")


def _get_latest_years(yearly_stats: DataFrame, k: int) -> DataFrame:
    return yearly_stats.orderBy(F.desc_nulls_last("release_year")).limit(k)

"""Batch job that builds reports from a CSV title catalog."""

from pyspark.sql import SparkSession

from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import read_csv
from tidemill.sources.tables import write_table, write_tables
from tidemill.workloads.titles import catalog


def report_titles(
    spark: SparkSession, csv_path: str, output_dir: str, multi_line: bool = False
) -> None:
    """Clean a CSV catalog of movies and TV series and build reports by year, type and genre.

    Writes ``clean`` and one table per report. Set ``multi_line`` if fields can contain newlines.
    """
    raw_titles = read_csv(spark, csv_path, SCHEMAS["titles"], multi_line=multi_line)
    titles = write_table(catalog.clean_titles(raw_titles), f"{output_dir}/clean")
    write_tables(
        output_dir,
        {
            "summary_stats": catalog.compute_cleaning_stats(raw_titles, titles),
            "by_year_and_type": catalog.count_titles_by_year_and_type(titles),
            "by_genre_and_type": catalog.count_titles_by_genre_and_type(titles),
            "genre_ratings": catalog.genre_ratings(titles),
            "yearly_output": catalog.yearly_output(titles),
            "yearly_growth": catalog.yearly_growth(titles),
            "hidden_gems": catalog.hidden_gems(titles),
        },
    )

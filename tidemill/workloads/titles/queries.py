"""Named queries over the movie and TV catalog."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import load
from tidemill.sources.formats import write_csv
from tidemill.sources.tables import read_table
from tidemill.workloads.titles import catalog, jobs


def titles_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job on a CSV export of the titles and return the cleaned table."""
    work_dir = new_work_folder(spark, "title-report")
    write_csv(load(spark, data_dir, "titles"), f"{work_dir}/csv")
    jobs.report_titles(spark, f"{work_dir}/csv", work_dir, multi_line=True)
    return read_table(spark, f"{work_dir}/clean")


def titles_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for release years, ratings and votes before and after cleaning."""
    return catalog.compute_cleaning_stats(
        load(spark, data_dir, "titles"), _load_clean_titles(spark, data_dir)
    )


def titles_by_year_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and TV series for each of the 10 latest release years."""
    return catalog.count_titles_by_year_and_type(_load_clean_titles(spark, data_dir))


def titles_by_genre_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and TV series for the top 15 genres by title count."""
    return catalog.count_titles_by_genre_and_type(_load_clean_titles(spark, data_dir))


def titles_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated genres with their total votes."""
    return catalog.genre_ratings(_load_clean_titles(spark, data_dir))


def titles_yearly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and mean rating for each of the 10 latest release years."""
    return catalog.yearly_output(_load_clean_titles(spark, data_dir))


def titles_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 release years with the largest increase in title count."""
    return catalog.yearly_growth(_load_clean_titles(spark, data_dir))


def titles_hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated titles with a low vote count."""
    return catalog.hidden_gems(_load_clean_titles(spark, data_dir))


def _load_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_titles(load(spark, data_dir, "titles"))

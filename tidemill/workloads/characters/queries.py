"""Named queries over the archived character, species and organization catalogs."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import read_archived_lines
from tidemill.sources.tables import read_table, write_tables
from tidemill.workloads.characters import catalogs, jobs

_ORGANIZATIONS = ("Lantern Circle", "Cinder Circle")


def species_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalogs as Parquet and report character counts and mean height per classification."""
    staging_dir = new_work_folder(spark, "catalogs")
    output_dir = new_work_folder(spark, "character-report")
    write_tables(
        staging_dir,
        {name: _load_catalog(spark, data_dir, name) for name in catalogs.ENTRY_SCHEMAS},
    )
    paths = (
        f"{staging_dir}/{name}" for name in ("characters", "species", "organizations")
    )
    jobs.report_characters(spark, *paths, output_dir, _ORGANIZATIONS)
    return read_table(spark, f"{output_dir}/classifications")


def characters_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten species by distinct character count."""
    return catalogs.top_species(_load_characters(spark, data_dir))


def characters_age_and_bmi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five oldest, youngest, lowest-BMI and highest-BMI characters."""
    return catalogs.find_age_and_bmi_extremes(_load_characters(spark, data_dir))


def organization_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaders and members of two selected organizations."""
    return catalogs.get_organization_members(
        _load_catalog(spark, data_dir, "organizations"), _ORGANIZATIONS
    )


def _load_catalog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return catalogs.parse_catalog(read_archived_lines(spark, data_dir, name), name)


def _load_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogs.deduplicate_characters(_load_catalog(spark, data_dir, "characters"))

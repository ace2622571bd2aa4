"""Reporting job for the character, species and organization catalogs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemill.sources.tables import read_table, write_table, write_tables
from tidemill.workloads.characters import catalogs


def report_characters(
    spark: SparkSession,
    characters_path: str,
    species_path: str,
    organizations_path: str,
    output_dir: str,
    organization_names: Sequence[str],
) -> None:
    """Build classification, species, membership, age and BMI reports from Parquet catalogs.

    Writes the tables characters, classifications, top_species, members and extremes.
    """
    raw_characters = read_table(spark, characters_path)
    characters = write_table(
        catalogs.deduplicate_characters(raw_characters), f"{output_dir}/characters"
    )
    species = catalogs.deduplicate_species(read_table(spark, species_path))
    organizations = read_table(spark, organizations_path)
    write_tables(
        output_dir,
        {
            "classifications": catalogs.build_classification_report(
                species, characters
            ),
            "top_species": catalogs.top_species(characters),
            "members": catalogs.get_organization_members(
                organizations, organization_names
            ),
            "extremes": catalogs.find_age_and_bmi_extremes(characters),
        },
    )

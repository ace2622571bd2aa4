"""Parsing, deduplication and reporting for the character catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import rounded_mean, rounded_quotient
from tidemill.functions.text import split_literal
from tidemill.operators.documents import decode_json
from tidemill.operators.joins import lookup_join
from tidemill.operators.reports import count_by, top_labels
from tidemill.operators.rows import deduplicate, top_k

# Record schema for each catalog.
ENTRY_SCHEMAS = {
    "characters": """struct<
        name: string, species: string, homeworld: string,
        year_born: double, height: double, weight: double
    >""",
    "species": """struct<
        name: string, classification: string, designation: string, average_height: double
    >""",
    "organizations": "struct<name: string, leader: string, members: string>",
}

_POSITION_COLUMNS = ("file_name", "line_no")


def parse_catalog(lines: DataFrame, catalog: str) -> DataFrame:
    """Parse the lines that are JSON objects into typed records with file name and line number."""
    return decode_json(lines, "line_text", ENTRY_SCHEMAS[catalog]).select(
        *_POSITION_COLUMNS, "body.*"
    )


def deduplicate_characters(characters: DataFrame) -> DataFrame:
    """Keep each character's first record by file position, falling back to height and weight."""
    dedup_keys = ("name", "species", "homeworld", "year_born")
    return deduplicate(characters, dedup_keys, _get_sort_columns(characters))


def deduplicate_species(species: DataFrame) -> DataFrame:
    """Drop exact duplicate species records. Names are not guaranteed to be unique."""
    return species.select(
        "name", "classification", "designation", "average_height"
    ).distinct()


def top_species(characters: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` species by character count."""
    return top_labels(count_by(characters, "species"), k).toDF(
        "place", "species", "character_count"
    )


def build_classification_report(species: DataFrame, characters: DataFrame) -> DataFrame:
    """Compute character counts and mean species height per classification.

    ``total_character_count`` also counts each species with no characters once. Characters are
    pre-aggregated by species, so even a large species contributes only one row to the join.
    """
    species_counts = count_by(characters, "species").toDF("name", "population")
    return (
        lookup_join(species, species_counts, ["name"])
        .groupBy("classification")
        .agg(
            F.sum(F.coalesce("population", F.lit(1))).alias("total_character_count"),
            F.sum(F.coalesce("population", F.lit(0))).alias("matched_characters"),
            rounded_mean(F.col("average_height"), 1).alias("mean_height"),
        )
    )


def find_age_and_bmi_extremes(characters: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` oldest, youngest, lowest-BMI and highest-BMI characters."""
    rankings = {
        "oldest": ("year_born", 1),
        "youngest": ("year_born", -1),
        "lowest_bmi": ("bmi", 1),
        "highest_bmi": ("bmi", -1),
    }
    ranking_structs = [
        F.struct(
            F.lit(name).alias("list_name"),
            F.col(metric).alias("figure"),
            (F.col(metric) * direction).alias("sort_key"),
        )
        for name, (metric, direction) in rankings.items()
    ]
    height = F.col("height").try_cast("decimal(18,16)")
    bmi = F.coalesce(
        rounded_quotient(F.col("weight"), height * height, 2),
        rounded_quotient(F.col("weight"), F.col("height") * F.col("height"), 2),
    )
    candidates = (
        characters.withColumn("bmi", bmi)
        .select("*", F.inline(F.array(*ranking_structs)))
        .filter(F.col("figure").isNotNull())
    )
    extremes = top_k(
        candidates, k, ["sort_key", *_get_sort_columns(characters)], ["list_name"]
    )
    return extremes.select(
        "list_name", "place", F.col("name").alias("character_name"), "figure"
    )


def get_organization_members(
    organizations: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Explode the leaders and members of the given organizations. A null list yields a null name."""
    return (
        organizations.filter(F.col("name").isin(*names))
        .select("name", F.explode(F.array("leader", "members")).alias("people"))
        .select(
            F.col("name").alias("organization"),
            F.explode_outer(split_literal(F.col("people"), ", ")).alias("member_name"),
        )
    )


def _get_sort_columns(characters: DataFrame) -> Sequence[str]:
    return (
        _POSITION_COLUMNS
        if set(_POSITION_COLUMNS) <= set(characters.columns)
        else ("name", "height", "weight")
    )

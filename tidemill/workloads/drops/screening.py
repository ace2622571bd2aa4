"""Line-level validation of incoming CSV files. One invalid line fails the whole file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal
from tidemill.functions.text import split_literal
from tidemill.operators.joins import lookup_join
from tidemill.operators.rows import deduplicate, filter_computed
from tidemill.plans.workspace import materialize
from tidemill.sources.formats import LOSSLESS_CSV_OPTIONS, from_rows, read_csv
from tidemill.sources.lines import source_folder
from tidemill.sources.named_files import FILE_IDENTITY, LISTING_SCHEMA

# Expected header columns of an incoming file.
FIELDS = ("timestamp", "value", "category")
HEADER = ",".join(FIELDS)
OUTPUT_PREFIX = "filtered_"
LOG_SCHEMA = (
    f"{LISTING_SCHEMA}, outcome string, rows_read bigint, rows_kept bigint, error string,"
    " batch string"
)

# Number of source lines per output part file, before filtering.
LINES_PER_PART = 250_000

_MISSING_HEADER_ERROR = f"the first line is not {HEADER}"
_TOO_WIDE = "too many fields"
_NOT_A_NUMBER = "the value is not a number"


def is_csv_file() -> Column:
    """Return whether ``file_name`` has a .csv extension."""
    return F.col("file_name").endswith(".csv")


def is_processed() -> Column:
    """Return whether ``outcome`` indicates that the file passed validation."""
    return F.col("outcome") == "processed"


def archive_path() -> Column:
    """Return a logged file's path relative to the archive directory."""
    return F.concat_ws("/", "batch", "file_name")


def find_new_files(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Return the listed files, excluding unchanged ones last logged as failed or ignored.

    Processed files are moved out of the directory, so a file that reuses such a name is always new.
    """
    file_version = F.struct("size_bytes", "modified_ns")
    log_entries = log.select(
        "file_name", "batch", F.when(~is_processed(), file_version).alias("left")
    )
    history = listing.join(log_entries, "file_name", "left")
    latest = deduplicate(history, ["file_name"], [F.desc("batch")])
    return latest.filter(~file_version.eqNullSafe(F.col("left"))).select(FILE_IDENTITY)


def parse_drops(lines: DataFrame, limit: float) -> DataFrame:
    """Parse numbered lines, flagging values above ``limit`` in ``kept`` and errors in ``defect``."""
    fields = {
        name: F.nullif(F.get("cells", index), F.lit(""))
        for index, name in enumerate(FIELDS)
    }
    is_non_numeric = F.col("reading").isNull() & (F.col("value") != "NaN")
    line_error = F.when(F.size("cells") > len(FIELDS), _TOO_WIDE).when(
        is_non_numeric, _NOT_A_NUMBER
    )
    return (
        lines.withColumn("cells", split_literal(F.col("line_text"), ","))
        .withColumns(fields)
        .withColumn("reading", parse_decimal(F.col("value")))
        .withColumns({"kept": F.col("reading") > limit, "defect": line_error})
    )


def validate_files(new_files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Validate each file, adding the log's result columns and the file's ``last_line``."""
    line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    is_header = F.col("line_text") == HEADER
    header_line_no = F.when(is_header, line_no)
    first_invalid_line = F.min(
        F.when(F.col("defect").isNotNull() & ~is_header, line_no)
    )
    first_extra_fields_line = F.min(F.when(F.col("defect") == _TOO_WIDE, line_no))
    first_error = F.when(
        first_invalid_line == first_extra_fields_line, _TOO_WIDE
    ).otherwise(_NOT_A_NUMBER)
    error = (
        F.when(
            ~(F.min(header_line_no) == F.min(line_no)).eqNullSafe(True),
            _MISSING_HEADER_ERROR,
        )
        .when(
            first_invalid_line.isNotNull(),
            _format_line_error(first_invalid_line, first_error),
        )
        .when(
            F.count(header_line_no) > 1,
            _format_line_error(F.max(header_line_no), F.lit("the header comes again")),
        )
    )
    is_valid = error.isNull()
    file_stats = parsed_lines.groupBy("file_name").agg(
        F.when(is_valid, F.count(line_no) - 1).alias("rows_read"),
        F.when(is_valid, F.count_if("kept")).alias("rows_kept"),
        error.alias("error"),
        F.max(line_no).alias("last_line"),
    )
    is_failed = is_csv_file() & F.col("rows_read").isNull()
    outcome = (
        F.when(is_failed, "failed")
        .when(is_csv_file(), "processed")
        .otherwise("ignored")
    )
    return new_files.join(file_stats, "file_name", "left").select(
        *FILE_IDENTITY,
        outcome.alias("outcome"),
        "rows_read",
        "rows_kept",
        F.when(is_failed, F.coalesce("error", F.lit(_MISSING_HEADER_ERROR))).alias(
            "error"
        ),
        "last_line",
    )


def plan_outputs(validation_results: DataFrame) -> DataFrame:
    """Return the output ``folder_name`` and ``last_part`` number for each valid ``file_name``."""
    return validation_results.filter(is_processed()).select(
        "file_name",
        F.concat(F.lit(OUTPUT_PREFIX), "file_name").alias("folder_name"),
        _part_number("last_line").alias("last_part"),
    )


def build_output_lines(parsed_lines: DataFrame, outputs: DataFrame) -> DataFrame:
    """Build the numbered lines of each part file: a header, then the rows that pass the filter."""
    csv_line = F.to_csv(F.struct(*FIELDS), LOSSLESS_CSV_OPTIONS)
    filtered_lines = lookup_join(
        filter_computed(parsed_lines, F.col("kept")), outputs, ["file_name"], "inner"
    )
    data_lines = filtered_lines.select(
        "folder_name", _part_number("line_no").alias("part"), "line_no", csv_line
    )
    parts = F.explode(F.sequence(F.lit(0), "last_part"))
    headers = outputs.select("folder_name", parts, F.lit(0), F.lit(HEADER))
    lines = data_lines.union(headers).toDF(
        "folder_name", "part", "line_no", "line_text"
    )
    return lines.withColumn("part_name", part_name(F.col("part")))


def part_name(part: Column) -> Column:
    """Return the file name for a part number. Every output has a part 0."""
    return F.format_string("part-%05d.csv", part)


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all published rows, adding each row's directory name as ``output_name``."""
    schema = "time_text string, reading double, category string"
    df = read_csv(spark, output_dir, schema, multi_line=False, recursive=True)
    return df.select(source_folder().alias("output_name"), "*")


def get_file_status(
    log: DataFrame, incoming_files: DataFrame, archived_files: DataFrame
) -> DataFrame:
    """Return the logged outcome for the latest version of each incoming or archived file.

    Files with no log entry are reported as waiting, or as ignored if they are not CSV files.
    """
    archived_paths = archived_files.select(F.col("file_name").alias("path"))
    log_entries = materialize(
        log.join(archived_paths, archive_path() == F.col("path"), "left")
    )
    archived_entries = log_entries.filter(F.col("path").isNotNull())
    incoming_entries = incoming_files.join(
        log_entries.filter(F.col("path").isNull()), FILE_IDENTITY, "left"
    )
    is_archived = F.col("path").isNotNull()
    latest = deduplicate(
        incoming_entries.unionByName(archived_entries),
        ["file_name"],
        [is_archived, F.desc("batch")],
    )
    return latest.select(
        "file_name",
        F.coalesce(
            "outcome", F.when(is_csv_file(), "waiting").otherwise("ignored")
        ).alias("outcome"),
        "rows_read",
        "rows_kept",
        F.when(is_archived, "archive").otherwise("incoming").alias("source_location"),
        "error",
    )


def build_inventory(listing: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    """Return one row per file name that is present, expected or both."""
    expected_rows = [[name, True] for name in set(expected_names)]
    expected_files = from_rows(
        listing.sparkSession, expected_rows, "file_name string, is_expected boolean"
    )
    return listing.join(expected_files, "file_name", "full").select(
        "file_name",
        F.col("size_bytes").isNotNull().alias("is_present"),
        F.col("is_expected").isNotNull().alias("is_expected"),
        "size_bytes",
    )


def _format_line_error(line_no: Column, message: Column) -> Column:
    return F.format_string("line %d: %s", line_no, message)


def _part_number(line_no_column: str) -> Column:
    return F.floor((F.col(line_no_column) - 1) / LINES_PER_PART)

"""Ingestion and reporting jobs for file-drop directories."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.workspace import materialize
from tidemill.sources.formats import read_csv
from tidemill.sources.lines import number_lines
from tidemill.sources.named_files import (
    find_files,
    list_files,
    move_files,
    publish_parts,
    read_files,
)
from tidemill.sources.tables import StoredTable, write_table
from tidemill.streaming.runs import run_repeatedly
from tidemill.workloads.drops import screening
from tidemill.workloads.drops.screening import is_csv_file, is_processed

_BATCH_PREFIX = "batch-"


def filter_file_drops(
    spark: SparkSession,
    watched_dir: str,
    output_dir: str,
    archive_dir: str,
    limit: float = 100,
    every: str | None = None,
    files_per_batch: int = 100_000,
) -> None:
    """Publish rows with a value above ``limit`` from each incoming CSV file, then archive the file.

    Each output is a directory of CSV part files and overwrites the output of any earlier file with
    the same name. The archive has one subdirectory per batch. An invalid file produces no output
    and stays in place until replaced by one with a different size or modification time. Every new
    file is recorded in the _log table in the output directory, which also serves as the checkpoint
    for restarts. Producers should rename files into place once they are fully written.
    """
    log = StoredTable(spark, f"{output_dir}/_log")

    def archive_batch(batch_label: str) -> None:
        processed_files = log.read().filter(
            (F.col("batch") == batch_label) & is_processed()
        )
        move_files(processed_files, watched_dir, f"{archive_dir}/{batch_label}")

    def process_batch(new_files: DataFrame) -> None:
        batch_label = f"{_BATCH_PREFIX}{log.version():08d}"
        lines = number_lines(read_files(new_files.filter(is_csv_file()), watched_dir))
        parsed_lines = screening.parse_drops(lines, limit)
        validation_results = materialize(
            screening.validate_files(new_files, parsed_lines)
        )
        outputs = screening.plan_outputs(validation_results)
        publish_parts(
            screening.build_output_lines(parsed_lines, outputs), outputs, output_dir
        )
        log.append(
            validation_results.drop("last_line").withColumn(
                "batch", F.lit(batch_label)
            ),
            batch_label,
        )
        archive_batch(batch_label)
        log.compact_recent(lambda df: df.sortWithinPartitions("outcome", "batch"))

    def ingest_new_files() -> None:
        new_files = materialize(
            screening.find_new_files(list_files(spark, watched_dir), log.read())
        )
        num_batches = math.ceil(new_files.count() / files_per_batch)
        for batch_index in range(num_batches):
            process_batch(
                new_files.filter(
                    F.pmod(F.xxhash64("file_name"), F.lit(num_batches)) == batch_index
                )
            )

    log.create(screening.LOG_SCHEMA)
    if batch_labels := [
        label for label in log.labels() if label.startswith(_BATCH_PREFIX)
    ]:
        archive_batch(batch_labels[-1])
    run_repeatedly(spark, ingest_new_files, every)


def report_file_drops(
    spark: SparkSession, watched_dir: str, output_dir: str, archive_dir: str
) -> DataFrame:
    """Return the outcome and current location of the latest version of each file.

    Also writes the result to the _status table in the output directory.
    """
    log = StoredTable(spark, f"{output_dir}/_log").read()
    expected_paths = log.filter(is_processed()).select(
        screening.archive_path().alias("file_name")
    )
    status = screening.get_file_status(
        log, list_files(spark, watched_dir), find_files(expected_paths, archive_dir)
    )
    return write_table(status, f"{output_dir}/_status")


def report_file_inventory(
    spark: SparkSession, folder: str, expected: Sequence[str] = ()
) -> DataFrame:
    """List the files in a directory with their sizes, and check for expected file names."""
    return screening.build_inventory(list_files(spark, folder), expected)


def sum_csv_columns(
    spark: SparkSession, path: str, left: str = "a", right: str = "b"
) -> DataFrame:
    """Read CSV with schema inference and add the sum of two columns as ``total``."""
    df = read_csv(spark, path, infer=True, multi_line=False)
    # An all-null column is inferred as a string.
    operands = [
        df[name].cast("double") if dict(df.dtypes)[name] == "string" else df[name]
        for name in (left, right)
    ]
    return df.withColumn("total", operands[0] + operands[1])

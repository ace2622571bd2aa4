"""Read and write UTF-8 text files with one row per line. Large files are split across tasks."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.operators.joins import lookup_join
from tidemill.operators.parsing import get_accepted_lines, get_rejected_lines
from tidemill.plans.workspace import materialize
from tidemill.session import configure
from tidemill.sources.folders import contains_file, is_file
from tidemill.sources.formats import from_rows
from tidemill.sources.named_files import (
    STORAGE_METADATA_PATTERN,
    find_files,
    list_files,
    read_files,
)
from tidemill.sources.tables import read_table, write_tables

# Spark's readers skip hidden files and fail on file names that contain a colon.
_UNSUPPORTED_NAME_PATTERN = "^[._]|:"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line with ``file_name``, ``split_start`` (byte offset) and ``line_text``.

    The path can be a file or a folder. All files are read except storage checksums and markers.
    Files whose names Spark's reader does not support are read by byte range instead.
    """
    is_unsupported = F.col("file_name").rlike(_UNSUPPORTED_NAME_PATTERN)
    text_df = configure(spark).read.text(path)
    lines_df = text_df.select(
        source_file().alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    if not contains_file(spark, path, _is_unsupported_name):
        return lines_df
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        folder = folder or "."
        listing_df = find_files(from_rows(spark, [[name]], "file_name string"), folder)
    else:
        folder = path
        listing_df = list_files(spark, path).filter(is_unsupported)
    return lines_df.filter(~is_unsupported).unionByName(read_files(listing_df, folder))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line_text`` for lines still in read order.

    Per-split line counts avoid having to sort the text. The input is materialized because a second
    read could produce different splits if executors were added or removed.
    """
    lines_df = materialize(
        lines_df.withColumn("read_order", F.monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    first_line_no = F.sum("lines").over(file_window) - F.col("lines") + 1
    offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first_read"))
        .select(
            "file_name",
            "split_start",
            (first_line_no - F.col("first_read")).alias("shift"),
        )
    )
    return lookup_join(lines_df, offsets_df, ["file_name", "split_start"]).select(
        "file_name",
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write ``line_text`` to one text file per task, without preserving source file boundaries."""
    lines_df.select("line_text").write.text(path)


def store_parsed(parsed_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write valid lines to table ``name`` and the rest to ``rejects``; return the valid table."""
    write_tables(
        folder,
        {name: get_accepted_lines(parsed_df), "rejects": get_rejected_lines(parsed_df)},
    )
    return read_table(parsed_df.sparkSession, f"{folder}/{name}")


def source_file() -> Column:
    """Return the name of each row's source file."""
    return _url_decode(F.col("_metadata.file_name"))


def source_folder() -> Column:
    """Return the name of each row's source folder."""
    return _url_decode(F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)))


def _is_unsupported_name(name: str) -> bool:
    return bool(re.search(_UNSUPPORTED_NAME_PATTERN, name)) and not re.fullmatch(
        STORAGE_METADATA_PATTERN, name
    )


def _url_decode(name: Column) -> Column:
    # Spark returns URI-encoded names, where "+" is literal and must not be decoded as a space.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)

"""File I/O with data-driven file names, which Spark's built-in data sources do not support.

I/O runs on the executors through Arrow filesystems (local, HDFS, S3, GCS and Azure). Existing
files are never overwritten, which also makes every task safe to retry.
"""

import re
import uuid
from collections.abc import Callable
from functools import partial
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import is_full_match
from tidemill.session import get_target_parallelism, get_size_setting_bytes
from tidemill.sources import file_tasks
from tidemill.sources.file_tasks import COMPRESSED_EXTENSIONS, S3_SCHEMES, Location
from tidemill.sources.folders import (
    STAGED,
    SUPERSEDED,
    absolute_uri,
    ensure_exists,
    storage_setting,
)

# Pickle by value so executors need PyArrow installed, but not this library.
cloudpickle.register_pickle_by_value(file_tasks)

# Files are sorted in chunks of at most 2 ** 14 consecutive lines.
_CHUNK_BITS = 14

# Columns that distinguish a file from an earlier version with the same name.
FILE_IDENTITY = ["file_name", "size_bytes", "modified_ns"]
LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_ns bigint"

_MAX_SPLIT_BYTES = 16 * 2**20

# Checksum and marker files that Hadoop-compatible storage writes alongside data files.
STORAGE_METADATA_PATTERN = r"\..*\.crc|_SUCCESS|.*_\$folder\$"

# Maps Hadoop ``fs.s3a`` settings to Arrow option names.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def resolve_location(spark: SparkSession, folder: str) -> Location:
    """Resolve a folder to a ``Location`` with the same endpoint and credentials that Spark uses."""
    uri = absolute_uri(spark, folder)
    return Location(uri, s3_options(uri, partial(storage_setting, spark)))


def s3_options(uri: str, get_conf: Callable[[str], str | None]) -> dict[str, object]:
    """Build Arrow S3 options from Hadoop settings. Per-bucket settings take precedence."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme not in S3_SCHEMES:
        return {}

    def get_value(key: str) -> str:
        return (
            get_conf(f"fs.s3a.bucket.{parsed_uri.netloc}.{key}")
            or get_conf(f"fs.s3a.{key}")
            or ""
        )

    options = {
        option: get_value(key) for key, option in _S3_OPTIONS.items() if get_value(key)
    }
    return options | {
        "scheme": (
            "http"
            if get_value("connection.ssl.enabled").lower() == "false"
            else "https"
        ),
        "force_virtual_addressing": get_value("path.style.access").lower() != "true",
    }


def write_files(lines_df: DataFrame, folder: str) -> int:
    """Write ``line_text`` to each ``file_name`` in ``line_no`` order and return the file count.

    Each file is written atomically, and existing files are skipped. Large files are sorted and
    written in parallel chunks, but a single task then concatenates them. For arbitrarily large
    outputs, use :func:`publish_parts`.
    """
    ensure_exists(lines_df.sparkSession, folder)
    target = resolve_location(lines_df.sparkSession, folder)
    chunk_id = F.concat_ws("/", F.shiftright("line_no", _CHUNK_BITS), "file_name")
    staged_df = _partition_by_chunk(lines_df, chunk_id).mapInArrow(
        partial(file_tasks.write_pieces, target), "piece string, draft string"
    )
    chunk_index, file_name = (F.split("piece", "/", 2)[i] for i in range(2))
    sorted_df = (
        staged_df.withColumn("file_name", file_name)
        .repartition("file_name")
        .sortWithinPartitions("file_name", chunk_index.cast("bigint"))
    )
    return _sum_file_counts(
        sorted_df.mapInArrow(partial(file_tasks.join_pieces, target), "files bigint")
    )


def publish_parts(lines_df: DataFrame, names_df: DataFrame, folder: str) -> None:
    """Publish each ``folder_name`` in ``names_df``, with one file per ``part_name`` in its lines.

    Part files are written to a staging folder and then moved into place. An existing folder with
    the same name is archived under ``_superseded``.
    """
    spark = lines_df.sparkSession
    write_id = uuid.uuid4().hex[:12]
    staging_dir = f"{STAGED}/{write_id}"
    backup_dir = f"{SUPERSEDED}/{write_id}"
    write_fn = partial(
        file_tasks.write_parts, resolve_location(spark, f"{folder}/{staging_dir}")
    )
    parts_df = _partition_by_chunk(
        lines_df, F.concat_ws("/", "folder_name", "part_name")
    )
    _sum_file_counts(parts_df.mapInArrow(write_fn, "files bigint"))
    swap_fn = partial(
        file_tasks.swap_folders,
        resolve_location(spark, folder),
        staging_dir,
        backup_dir,
    )
    _sum_file_counts(
        _repartition_files(names_df.select("folder_name")).mapInArrow(
            swap_fn, "files bigint"
        )
    )


def move_files(listing_df: DataFrame, source: str, target: str) -> int:
    """Move the listed files to another folder on the same filesystem and return the number moved.

    A file is skipped if it has changed since it was listed or its name exists in the target.
    """
    spark = listing_df.sparkSession
    move_fn = partial(
        file_tasks.move_files,
        resolve_location(spark, source),
        resolve_location(spark, target),
    )
    return _sum_file_counts(
        _repartition_files(listing_df.select(FILE_IDENTITY)).mapInArrow(
            move_fn, "files bigint"
        )
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``FILE_IDENTITY`` for all files directly in a folder, including empty and hidden ones.

    Listing cannot be parallelized, so one task streams the names. Metadata is fetched in parallel.
    """
    seed_df = spark.range(1, numPartitions=1)
    names_df = seed_df.mapInArrow(
        partial(file_tasks.list_names, resolve_location(spark, folder)), LISTING_SCHEMA
    )
    return _stat_files(
        names_df.filter(~is_full_match(F.col("file_name"), STORAGE_METADATA_PATTERN)),
        folder,
    )


def find_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Return ``FILE_IDENTITY`` for each existing ``file_name``, a path relative to ``folder``."""
    null_col = F.lit(None).cast("bigint")
    return _stat_files(
        names_df.select("file_name", null_col, null_col).toDF(*FILE_IDENTITY), folder
    )


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read only the listed files, returning ``file_name``, ``split_start`` and ``line_text``."""
    spark = listing_df.sparkSession
    split_bytes = min(
        get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes"),
        _MAX_SPLIT_BYTES,
    )
    is_compressed = F.col("file_name").rlike(
        rf"({'|'.join(map(re.escape, COMPRESSED_EXTENSIONS))})\z"
    )
    max_offset = F.when(is_compressed, 0).otherwise(F.col("size_bytes") - 1)
    offsets = F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes))).alias(
        "split_start"
    )
    splits_df = listing_df.filter(F.col("size_bytes") > 0).select("file_name", offsets)
    lines_df = splits_df.repartition(
        get_target_parallelism(spark), *splits_df.columns
    ).mapInArrow(
        partial(file_tasks.read_splits, resolve_location(spark, folder), split_bytes),
        "file_name string, split_start bigint, line_text binary",
    )
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def _stat_files(names_df: DataFrame, folder: str) -> DataFrame:
    stat_fn = partial(
        file_tasks.describe_files, resolve_location(names_df.sparkSession, folder)
    )
    return _repartition_files(names_df).mapInArrow(stat_fn, LISTING_SCHEMA)


def _repartition_files(df: DataFrame) -> DataFrame:
    """Repartition a listing across all cores. Rows are small, but each requires a storage call."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )


def _partition_by_chunk(lines_df: DataFrame, chunk_id: Column) -> DataFrame:
    return (
        lines_df.select(chunk_id.alias("piece"), "line_no", "line_text")
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .drop("line_no")
    )


def _sum_file_counts(counts_df: DataFrame) -> int:
    return counts_df.agg(F.sum("files")).first()[0] or 0

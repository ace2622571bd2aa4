"""Readers and writers for CSV, JSON, Avro and Parquet. Writers fail if the output path exists."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.session import configure, get_target_parallelism, session_settings
from tidemill.sources.folders import is_file

Schema = StructType | str

# The short name "avro" is only registered when the optional connector package is installed.
_AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# By default, a file stream ignores files more than a week older than the newest one it has seen.
# Moved files keep their modification time, so they could otherwise be skipped.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Unless this is lowered, Spark launches one listing task per folder when reading many folders.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Multiline CSV is not splittable, so keep the output files small.
_CSV_ROWS_PER_FILE = 250_000

# By default, Spark's CSV writer trims whitespace, drops microseconds and escapes with a backslash.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _MICROSECOND_TIMESTAMP_FORMAT,
}


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a job's arguments.

    The rows are embedded in the query plan, so Spark knows their size and needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return configure(spark).createDataFrame(table, struct_type)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema | None = None,
    *,
    infer: bool = False,
    sep: str = ",",
    multi_line: bool = True,
    recursive: bool = False,
) -> DataFrame:
    """Read RFC 4180 CSV with a header, using ``schema``, inferred types or all string columns.

    An empty field is read as null and a quoted empty field as an empty string. Disable
    ``multi_line`` if no field contains a line break, so Spark can split large files across tasks.

    An explicit schema is applied by position. Without one, all files must have the same header,
    with no duplicate column names.
    """
    reader = configure(spark).read.options(
        sep=sep,
        escape='"',
        multiLine=multi_line,
        recursiveFileLookup=recursive,
        # The default nullValue is the empty string, which would turn "" into null as well.
        nullValue=uuid.uuid4().hex,
    )
    if schema is not None:
        with session_settings(
            spark, {_LISTING_PARALLELISM_SETTING: str(get_target_parallelism(spark))}
        ):
            return reader.csv(path, schema=schema, header=True)
    inferred_schema = reader.csv(path, header=True, inferSchema=infer).schema
    _reject_duplicate_columns(inferred_schema.names, reader, path)
    # Spark cannot validate headers if it generated a name for an empty header field.
    has_unnamed_columns = any(
        name == f"_c{i}" for i, name in enumerate(inferred_schema.names)
    )
    return reader.csv(
        path, schema=inferred_schema, header=True, enforceSchema=has_unnamed_columns
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV that round-trips through :func:`read_csv`. Empty input writes only a header."""
    df.write.option("maxRecordsPerFile", _CSV_ROWS_PER_FILE).csv(
        path, header=True, **LOSSLESS_CSV_OPTIONS
    )


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: Schema | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON Lines or, with ``multi_line``, one JSON array per file.

    Without a schema, the columns are the union of the fields of all documents.
    """
    return configure(spark).read.json(path, schema=schema, multiLine=multi_line)


def write_json(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON document per row, including null fields."""
    df.write.json(
        path, ignoreNullFields=False, timestampFormat=_MICROSECOND_TIMESTAMP_FORMAT
    )


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files using their embedded schema."""
    return configure(spark).read.format(_AVRO_FORMAT).load(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Write Avro files."""
    df.write.format(_AVRO_FORMAT).save(path)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file or folder. Passing a schema avoids a schema inference job."""
    reader = configure(spark).read
    return (reader.schema(schema) if schema else reader).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or a folder's files as they arrive, oldest first."""
    reader = (
        configure(spark).readStream.schema(schema).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # A file stream requires a folder or a glob, so wrap the file name in a glob pattern.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Write Parquet without a shuffle, optionally partitioned and sorted within each file."""
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    df.write.partitionBy(*partition_by).parquet(path)


def _reject_duplicate_columns(
    columns: Sequence[str], reader: DataFrameReader, path: str | list[str]
) -> None:
    """Raise on duplicate header names, which Spark silently suffixes with their column index."""
    if any(name.endswith(str(i)) for i, name in enumerate(columns)):
        header = reader.csv(path, header=False, inferSchema=False).first()
        duplicates = [
            field for i, field in enumerate(header) if f"{field}{i}" == columns[i]
        ]
        if duplicates:
            raise ValueError(
                f"column names collide in the header: {', '.join(duplicates)}"
            )

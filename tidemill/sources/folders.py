"""Folder and marker file utilities for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Hidden subfolders of an output folder, for in-progress writes and replaced outputs.
STAGED, SUPERSEDED = "_staged", "_superseded"


class MarkerFolder:
    """A folder of small text marker files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = _file_system(spark, path)

    def names(self) -> list[str]:
        """Return the marker names, or an empty list if the folder does not exist yet."""
        names = _get_file_names(self._spark, _list_statuses(self._spark, self._path))
        return [name for name in names if not name.startswith(".")]

    def read(self, name: str) -> str:
        """Return the contents of a marker file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str = "") -> None:
        """Create a marker atomically by writing a hidden staging file and renaming it."""
        staging_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(staging_path, self._child(name)):
            raise OSError(f"could not create {self._path}/{name}")

    def _child(self, name: str) -> JavaObject:
        return _hadoop_path(self._spark, f"{self._path}/{name}")


def publish_folder(
    spark: SparkSession, parent: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a staging folder, move it to ``parent/name`` and return that path.

    An existing folder with the same name is archived under ``_superseded``.
    """
    write_id = uuid.uuid4().hex[:12]
    target = f"{parent}/{name}"
    staging_path = f"{parent}/{STAGED}/{write_id}"
    write_fn(staging_path)
    if exists(spark, target):
        ensure_exists(spark, f"{parent}/{SUPERSEDED}/{write_id}")
        _rename(spark, target, f"{parent}/{SUPERSEDED}/{write_id}/{name}")
    _rename(spark, staging_path, target)
    return target


def contains_file(
    spark: SparkSession, path: str, predicate: Callable[[str], object]
) -> bool:
    """Check if the path is, or directly contains, a file whose name satisfies ``predicate``."""
    statuses = _list_statuses(spark, path)
    indexed_names = enumerate(_get_file_names(spark, statuses))
    return any(predicate(name) and statuses[i].isFile() for i, name in indexed_names)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, including scheme and authority."""
    qualified_path = _file_system(spark, path).makeQualified(_hadoop_path(spark, path))
    return qualified_path.toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check if a file or folder exists at the path."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Check if the path is an existing file rather than a folder."""
    return _file_system(spark, path).isFile(_hadoop_path(spark, path))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    return (
        _file_system(spark, path)
        .getContentSummary(_hadoop_path(spark, path))
        .getLength()
    )


def storage_setting(spark: SparkSession, name: str) -> str | None:
    """Resolve a Hadoop setting as Spark's readers do: session config first, then cluster config."""
    return spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().get(name)


def ensure_exists(spark: SparkSession, path: str) -> None:
    """Create a folder unless the path already exists."""
    filesystem = _file_system(spark, path)
    target = _hadoop_path(spark, path)
    if not filesystem.exists(target):
        filesystem.mkdirs(target)


def _list_statuses(spark: SparkSession, path: str) -> JavaObject | list:
    filesystem = _file_system(spark, path)
    target = _hadoop_path(spark, path)
    return filesystem.listStatus(target) if filesystem.exists(target) else []


def _get_file_names(spark: SparkSession, statuses: JavaObject | list) -> list[str]:
    """Return the file names, fetched as one string to avoid a Py4J round trip per file."""
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0")]


def _rename(spark: SparkSession, source: str, target: str) -> None:
    paths = _hadoop_path(spark, source), _hadoop_path(spark, target)
    if not _file_system(spark, source).rename(*paths):
        raise OSError(f"could not move {source} to {target}")


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())

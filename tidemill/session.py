"""Create and configure Spark sessions with the settings the library requires."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Evaluate dates, months and cutoffs in UTC, regardless of the cluster's time zone.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates plan building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A long-running stream would otherwise keep the checkpointed results of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings let each micro-batch reuse the code generated for the previous one.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tidemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session. Called by every reader in the library."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Read a size setting with a value such as ``10MB`` or ``-1`` and return it in bytes."""
    number, unit = re.fullmatch(
        r"\s*(-?\d+)([kmgtp]?)b?\s*", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

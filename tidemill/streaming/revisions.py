"""Incremental per-period reports whose results are independent of micro-batch boundaries.

Spark cannot rank a streaming aggregate, and a watermark would drop late rows. Instead, each batch
stores its partial aggregates, and each affected period is recomputed from all of its aggregates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators.joins import filter_to_batch_keys
from tidemill.sources.formats import from_rows
from tidemill.sources.tables import StoredTable

Transform = Callable[[DataFrame], DataFrame]


class IncrementalReport:
    """A report stored in ``folder``, with a few ranked rows per value of the ``period`` column.

    ``summarize`` aggregates rows into totals and must also accept its own output. ``rank`` converts
    totals to report rows, with the rank in ``place``. Both must preserve the ``period`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: str,
        summarize: Transform,
        rank: Transform,
    ):
        self._totals = StoredTable(spark, f"{folder}/totals")
        self._revisions = StoredTable(spark, f"{folder}/revisions")
        self._period = period
        self._summarize = summarize
        self._rank = rank

    def create(self, input_schema: StructType) -> None:
        """Initialize the report from the input schema so it is readable before the first batch."""
        if not self._revisions.version():
            empty_totals = self._summarize(
                from_rows(self._totals.spark, [], input_schema)
            )
            self._revisions.create(self._revision(empty_totals, empty_totals).schema)

    def update(self, batch: DataFrame, label: str) -> None:
        """Apply a micro-batch to the report. Replaying the same label is idempotent."""
        self._totals.append(self._summarize(batch), label)
        delta = self._totals.read_labelled(label)
        self._revisions.append(
            self._revision(delta, self._totals_of_periods_in(delta)), label
        )
        # Sort by period so later batches can skip the files of unaffected periods.
        self._totals.compact_recent(
            lambda df: self._summarize(df).orderBy(self._period)
        )
        self._revisions.compact_recent(self._latest)

    def read(self) -> DataFrame:
        """Return the latest report revision for each period."""
        latest = self._latest(self._revisions.read())
        return latest.filter(F.col("place").isNotNull()).drop("revision")

    def _totals_of_periods_in(self, delta: DataFrame) -> DataFrame:
        if self._totals.version() == 1:
            return delta
        return filter_to_batch_keys(self._totals.read(), delta, self._period)

    def _revision(self, delta: DataFrame, totals: DataFrame) -> DataFrame:
        # Add a sentinel row (null place) per affected period, so its report can become empty.
        affected_periods = delta.select(self._period).distinct()
        report = self._rank(totals).unionByName(
            affected_periods, allowMissingColumns=True
        )
        return report.withColumn(
            "revision", F.lit(self._revisions.version() + 1).cast("bigint")
        )

    def _latest(self, revisions: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(self._period).orderBy(F.desc("revision"))
        )
        return (
            revisions.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

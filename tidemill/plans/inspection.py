"""Summarize the properties of a physical plan that affect scalability."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Operators that scale poorly with data size or run Python once per row.
_HAZARDS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@dataclass(frozen=True)
class PlanSummary:
    """Summary of a DataFrame's physical plan. ``text`` is the formatted explain output."""

    text: str

    @property
    def operators(self) -> list[str]:
        """The names of the physical operators, inputs first."""
        return re.findall(r"^\(\d+\) (\w+)", self.text, re.MULTILINE)

    @property
    def shuffles(self) -> int:
        """The number of shuffle exchanges, excluding broadcasts."""
        return self.operators.count("Exchange")

    @property
    def hazards(self) -> list[str]:
        """The expensive operators in this plan, which the library should never need."""
        return [name for name in self.operators if name in _HAZARDS]

    @property
    def pushed_filters(self) -> list[str]:
        """The filters pushed down to the data source, for each scan that has any."""
        return re.findall(r"^PushedFilters: \[(.*)\]$", self.text, re.MULTILINE)

    @property
    def read_schemas(self) -> list[str]:
        """The schema read by each scan."""
        return re.findall(r"^ReadSchema: struct<(.*)>$", self.text, re.MULTILINE)


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the physical plan of ``df`` without executing it."""
    # Get the explain() output from the JVM. Capturing stdout would mix plans from different threads.
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return PlanSummary(sql_utils.explainString(df._jdf.queryExecution(), "formatted"))

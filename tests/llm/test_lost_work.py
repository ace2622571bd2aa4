"""Test operators under task retries, in a subprocess whose workers cannot import the library."""

import subprocess
import sys
from pathlib import Path

# Fail the first attempt of every Python task after it has produced its output.
_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from tidemill.llm import queries
from tidemill.session import build_session

settings = {"spark.sql.shuffle.partitions": "3", "spark.checkpoint.dir": "shared"}
spark = build_session("lost-work", "local[3,2]", settings | {"spark.log.level": "OFF"})
chosen = queries.simhash_components, queries.training_shards, queries.repeat_removal
undisturbed = [sorted(query(spark, sys.argv[2]).collect()) for query in chosen]


def fail_once(df, function, schema, map_in_arrow=DataFrame.mapInArrow):
    def task(batches):
        yield from function(batches)
        if not TaskContext.get().attemptNumber():
            raise OSError("lost for the test")

    return map_in_arrow(df, task, schema)


DataFrame.mapInArrow = fail_once
assert [sorted(query(spark, sys.argv[2]).collect()) for query in chosen] == undisturbed
"""


def test_task_retries_do_not_change_results(data_root, tmp_path):
    arguments = [str(Path(__file__).parents[2]), str(data_root / "sf0.001")]
    result = subprocess.run(
        [sys.executable, "-c", _SCRIPT, *arguments],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=600,
        check=False,
    )
    assert result.returncode == 0, result.stderr[-4_000:]

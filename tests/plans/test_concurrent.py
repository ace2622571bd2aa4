from threading import Barrier

import pytest

from tidemill.plans.concurrent import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    property_values = []

    def action():
        barrier.wait()
        property_values.append(sc.getLocalProperty("team"))

    sc.setLocalProperty("team", "reports")
    run_concurrently(spark, [action, action])
    sc.setLocalProperty("team", None)
    assert property_values == ["reports", "reports"]


def test_exception_propagates_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]

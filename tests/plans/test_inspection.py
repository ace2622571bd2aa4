from tidemill.plans.inspection import summarize_plan


def test_non_equi_join_is_flagged_as_hazard(spark):
    left = spark.range(3).toDF("a")
    right = spark.range(3).toDF("b")
    assert summarize_plan(left.join(right, left.a < right.b)).hazards == [
        "BroadcastNestedLoopJoin"
    ]
    assert summarize_plan(left.join(right, left.a == right.b)).hazards == []


def test_shuffles_are_counted(spark):
    assert summarize_plan(spark.range(3).repartition(2)).shuffles == 1

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tidemill.operators import mutation
from tidemill.sources.formats import from_rows


@pytest.fixture
def pairs(spark):
    data = [
        [1, "x", "y", True],
        [2, None, None, True],
        [3, "x", "y", None],
        [4, "", None, False],
    ]
    return from_rows(spark, data, "id int, a string, b string, chosen boolean")


def test_update_where_evaluates_assignments_against_original_values(pairs):
    assignments = {
        "a": F.col("b"),
        "b": F.col("a"),
        "chosen": F.lit(False),
        "new": F.lit(1),
    }
    assert rows(mutation.update_where(pairs, F.col("chosen"), assignments)) == [
        (1, "y", "x", False, 1),
        (2, None, None, False, 1),
        (3, "x", "y", None, None),
        (4, "", None, False, None),
    ]


@pytest.mark.parametrize(("wanted", "changed"), [("x", [(1,)]), ("absent", [])])
def test_update_first_updates_at_most_one_row(pairs, wanted, changed):
    updated_df = mutation.update_first(
        pairs, F.col("a") == wanted, ["id"], {"b": F.lit("new")}
    )
    assert updated_df.count() == 4
    assert rows(updated_df.filter("b = 'new'"), "id") == changed


def test_delete_where_retains_rows_with_null_condition(pairs):
    retained_df, deleted_df = mutation.delete_where(pairs, F.col("chosen"))
    assert (rows(retained_df, "id"), rows(deleted_df, "id")) == (
        [(3,), (4,)],
        [(1,), (2,)],
    )


def test_audited_update_matches_audit_changes(pairs):
    fields = {"a": "first", "b": "second"}
    updated_df, audit_df = mutation.audited_update(
        pairs, F.col("id") != 3, {"a": pairs.b}, "id", fields
    )
    assert rows(audit_df) == [(1, "first", "x", "y"), (4, "first", "", None)]
    assert rows(mutation.audit_changes(pairs, updated_df, "id", fields)) == rows(
        audit_df
    )


def test_inserts_and_deletes_are_not_audited(pairs):
    before_df = pairs.filter("id < 3")
    after_df = pairs.filter("id > 1")
    assert rows(mutation.audit_changes(before_df, after_df, "id", {"a": "a"})) == []

"""All names and email addresses in these tests are synthetic."""

from datetime import date, timedelta

import pytest

from tests.support import NOW, write_stream_batch, rows, run_with_restarts
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import from_rows
from tidemill.workloads.submissions import jobs


def make_submission(submission_id, email, seconds=0, country="USA"):
    return (
        submission_id,
        NOW + timedelta(seconds=seconds),
        " Ada ",
        "1990-1-2",
        "2.5",
        email,
        country,
    )


def create_submissions_df(spark, *submissions):
    return from_rows(spark, submissions, SCHEMAS["form_submissions"])


@pytest.mark.usefixtures("either_path")
def test_deduplicates_by_email_across_batches_and_restarts(
    spark, table, tmp_path, checkpoint
):
    batches = [
        [
            make_submission(1, "a@x.test", 1),
            make_submission(2, " a@x.test"),
            make_submission(3, "b@x.test", country="Mars"),
        ],
        [
            make_submission(4, "a@x.test", 2),
            make_submission(5, "b@x.test", 2),
            make_submission(6, "A@x.test", 2),
        ],
    ]
    for batch in batches:
        write_stream_batch(
            create_submissions_df(spark, *batch).toArrow(), tmp_path / "in"
        )
    source = str(tmp_path / "in")
    accepted = table("store")
    rejected = table("refused")
    run_with_restarts(
        lambda: jobs.take_in_submissions(
            source, accepted, rejected, checkpoint, files_per_batch=1
        )
    )

    stored = rows(accepted.read(), "submission_id", "email")
    assert stored == [(2, "a@x.test"), (5, "b@x.test"), (6, "A@x.test")]
    assert accepted.read().select("record_id").distinct().count() == 3
    reasons = rows(rejected.read(), "submission_id", "reason")
    assert reasons == [(1, "repeated_email"), (3, "bad_country"), (4, "repeated_email")]


def test_valid_rows_are_cast_and_rejected_rows_keep_raw_values(spark, table, tmp_path):
    submissions = make_submission(1, "a@x.test", country="Chile"), make_submission(
        2, " b@x.test"
    )
    jobs.validate_submissions(
        create_submissions_df(spark, *submissions), str(tmp_path), countries=["Chile"]
    )
    valid_row = (1, "Ada", date(1990, 1, 2), 2.5, "a@x.test", "Chile", NOW)
    assert rows(table("valid").read()) == [valid_row]
    assert rows(table("rejected").read()) == [(*submissions[1], "bad_country")]

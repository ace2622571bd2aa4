"""Jobs that validate and register sign-ups. Rejected rows are always stored with a reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemill.plans.workspace import materialize
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import stream_parquet
from tidemill.sources.tables import StoredTable, write_tables
from tidemill.streaming.runs import run_batches
from tidemill.workloads.submissions.rules import (
    COUNTRIES,
    DUPLICATE_REASONS,
    flag_duplicate_emails,
    apply_validation_rules,
    build_new_records,
    get_rejected_rows,
    get_valid_rows,
)


def validate_submissions(
    submissions: DataFrame, output_dir: str, countries: Sequence[str] = COUNTRIES
) -> None:
    """Validate raw submissions and write the ``valid`` and ``rejected`` tables."""
    validated = apply_validation_rules(submissions, countries)
    write_tables(
        output_dir,
        {"valid": get_valid_rows(validated), "rejected": get_rejected_rows(validated)},
    )


def admit_submissions(
    submissions: DataFrame,
    users: DataFrame,
    output_dir: str,
    countries: Sequence[str] = COUNTRIES,
) -> None:
    """Validate submissions, deduplicate against ``users``, and write ``accepted`` and ``refused``."""
    flagged = flag_duplicate_emails(
        materialize(apply_validation_rules(submissions, countries)), users
    )
    write_tables(
        output_dir,
        {"accepted": build_new_records(flagged), "refused": get_rejected_rows(flagged)},
    )


def take_in_submissions(
    source_dir: str,
    accepted_table: StoredTable,
    rejected_table: StoredTable,
    checkpoint: str,
    countries: Sequence[str] = COUNTRIES,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream Parquet files from a directory and store the first valid submission per email.

    The earliest submission in a batch is kept, and earlier batches take precedence, so set
    ``files_per_batch`` only if the files were written in submission order. Duplicates are
    rejected as ``repeated_email``, both within and across batches.
    """
    submissions = stream_parquet(
        accepted_table.spark, source_dir, SCHEMAS["form_submissions"], files_per_batch
    )
    validated = apply_validation_rules(submissions, countries)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        # A retried batch must not treat the rows it already wrote as existing registrations.
        flagged = flag_duplicate_emails(
            materialize(batch), accepted_table.read_before(batch_label)
        )
        accepted_table.append(build_new_records(flagged), batch_label)
        reason_mapping = dict.fromkeys(DUPLICATE_REASONS, "repeated_email")
        rejected_table.append(
            get_rejected_rows(flagged).replace(reason_mapping, subset="reason"),
            batch_label,
        )

    accepted_table.create(build_new_records(validated).schema)
    rejected_table.create(get_rejected_rows(validated).schema)
    run_batches(validated, process_batch, checkpoint, trigger_interval)

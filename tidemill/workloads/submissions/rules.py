"""Validation and email deduplication rules for sign-up submissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal
from tidemill.functions.text import is_blank, is_full_match, strip_space
from tidemill.functions.times import parse_date
from tidemill.operators.columns import add_insert_defaults
from tidemill.operators.joins import lookup_join, semi_join
from tidemill.operators.rows import filter_computed

# Countries and email format accepted by the sign-up form.
COUNTRIES = ("USA", "Germany", "Russia", "India")
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"

# Rejection reasons for otherwise valid submissions.
DUPLICATE_REASONS = ALREADY_STORED, REPEAT_IN_BATCH = (
    "already_stored",
    "repeat_in_batch",
)


def apply_validation_rules(
    submissions: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Add the parsed ``form`` struct and the first failed rule as ``reason`` (null if valid)."""
    parsed_form = F.struct(
        strip_space(F.col("full_name")).alias("full_name"),
        _parse_birth_date().alias("birth_date"),
        parse_decimal(strip_space(F.col("balance"))).alias("balance"),
        strip_space(F.col("email")).alias("email"),
    )
    rules = {
        "blank_name": F.col("form.full_name") != "",
        "bad_birth_date": F.col("form.birth_date").isNotNull(),
        "future_birth_date": F.col("form.birth_date") <= F.to_date("received_at"),
        "bad_balance": F.col("form.balance").isNotNull(),
        "negative_balance": F.col("form.balance") >= 0,
        "bad_email": is_full_match(F.col("form.email"), EMAIL_PATTERN),
        "bad_country": F.col("country").isin(*countries),
    }
    violations = [
        F.when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    ]
    return submissions.withColumn("form", parsed_form).withColumn(
        "reason", F.coalesce(*violations)
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the trimmed, parsed fields of submissions with no rejection reason."""
    return filter_computed(validated, F.col("reason").isNull()).select(
        "submission_id",
        "form.full_name",
        "form.birth_date",
        F.col("form.balance").cast("float").alias("balance"),
        "form.email",
        "country",
        F.col("received_at").alias("submitted_at"),
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected submissions with their raw values and ``reason``."""
    return filter_computed(validated, F.col("reason").isNotNull()).drop("form")


def build_new_records(validated: DataFrame) -> DataFrame:
    """Return the rows from :func:`get_valid_rows`, each with a generated ``record_id``."""
    return add_insert_defaults(get_valid_rows(validated), {}, id_column="record_id")


def flag_duplicate_emails(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Set ``reason`` on otherwise valid submissions that have a duplicate email.

    The reason is ``already_stored`` if the email is in ``existing``, otherwise ``repeat_in_batch``
    for all but the earliest submission. Invalid submissions are ignored when detecting duplicates.
    """
    keyed = validated.withColumn(
        "claim", F.when(F.col("reason").isNull(), F.col("form.email"))
    )
    duplicate_reason = F.when(F.col("taken"), ALREADY_STORED).when(
        F.col("submission_id") != F.col("winner"), REPEAT_IN_BATCH
    )
    return (
        lookup_join(keyed, _find_email_conflicts(keyed, existing), ["claim"])
        .withColumn("reason", F.coalesce("reason", duplicate_reason))
        .select(*validated.columns)
    )


def count_daily_anomalies(submissions: DataFrame) -> DataFrame:
    """Count total submissions, future birth dates and blank names per received date."""
    received_date = F.to_date("received_at")
    return submissions.groupBy(received_date.alias("received_date")).agg(
        F.count("*").alias("submissions"),
        F.count_if(_parse_birth_date() > received_date).alias("future_birth_dates"),
        F.count_if(is_blank(F.col("full_name"))).alias("empty_names"),
    )


def _find_email_conflicts(submissions: DataFrame, existing: DataFrame) -> DataFrame:
    """Find stored (``taken``) or duplicate emails, with the earliest submission as ``winner``."""
    # The existing table may be much larger, so filter it to the batch's emails without a shuffle.
    existing_emails = semi_join(
        existing.select(F.col("email").alias("claim")), submissions, ["claim"]
    )
    candidates = submissions.filter(F.col("claim").isNotNull()).select(
        "claim", F.struct("received_at", "submission_id").alias("bid")
    )
    return (
        candidates.unionByName(existing_emails, allowMissingColumns=True)
        .groupBy("claim")
        .agg(
            F.count("*").alias("holders"),
            F.bool_or(F.col("bid").isNull()).alias("taken"),
            F.min("bid")["submission_id"].alias("winner"),
        )
        .filter(F.col("holders") > 1)
        .drop("holders")
    )


def _parse_birth_date() -> Column:
    return parse_date(F.col("birth_date"), padded=False)

"""Independent reference implementations of the submission queries in DuckDB SQL."""

from tidemill.workloads.sql_fragments import (
    try_cast_double,
    try_cast_date,
    strip_whitespace,
)

_BIRTH_DATE = try_cast_date("birth_date", r"\d{4}-\d\d?-\d\d?")

_VALIDATED_SUBQUERY = f"""(
SELECT submission_id, received_at, country, {strip_whitespace("coalesce(full_name, '')")} AS name,
    {_BIRTH_DATE} AS born, {try_cast_double(strip_whitespace("balance"))} AS amount,
    {strip_whitespace("coalesce(email, '')")} AS address,
    CASE WHEN name = '' THEN 'blank_name'
        WHEN born IS NULL THEN 'bad_birth_date'
        WHEN born > received_at::DATE THEN 'future_birth_date'
        WHEN amount IS NULL THEN 'bad_balance'
        WHEN amount < 0 THEN 'negative_balance'
        WHEN address NOT LIKE '_%@_%._%' OR address LIKE '%@%@%' THEN 'bad_email'
        WHEN coalesce(country, '') NOT IN ('USA', 'Germany', 'Russia', 'India') THEN 'bad_country'
    END AS reason
FROM form_submissions
)"""

_IS_EARLIEST = (
    "row_number() OVER (PARTITION BY address ORDER BY received_at, submission_id) = 1"
)

SUBMISSIONS_REJECTIONS = (
    f"SELECT submission_id, reason FROM {_VALIDATED_SUBQUERY} WHERE reason IS NOT NULL"
)

SUBMISSIONS_ADMIT_UNIQUE = f"""
SELECT submission_id, address AS email,
    CASE WHEN address IN (SELECT u.email FROM app_users u) THEN 'already_stored'
        WHEN {_IS_EARLIEST} THEN 'accepted' ELSE 'repeat_in_batch' END AS outcome
FROM {_VALIDATED_SUBQUERY} WHERE reason IS NULL
"""

# Excludes record_id, which is non-deterministic.
SUBMISSIONS_INTAKE_STREAM = f"""
SELECT submission_id, name AS full_name, born AS birth_date, amount::FLOAT AS balance,
    address AS email, country, received_at AS submitted_at
FROM {_VALIDATED_SUBQUERY} WHERE reason IS NULL QUALIFY {_IS_EARLIEST}
"""

SUBMISSIONS_REFUSED_STREAM = f"""
SELECT typed.*, coalesce(reason, 'repeated_email') AS reason
FROM form_submissions typed JOIN {_VALIDATED_SUBQUERY} USING (submission_id)
WHERE submission_id NOT IN (SELECT submission_id FROM ({SUBMISSIONS_INTAKE_STREAM}))
"""

SUBMISSIONS_DAILY_ANOMALIES = f"""
SELECT received_at::DATE AS received_date, count(*) AS submissions,
    count(*) FILTER (born > received_at::DATE) AS future_birth_dates,
    count(*) FILTER (name = '') AS empty_names
FROM {_VALIDATED_SUBQUERY} GROUP BY ALL
"""

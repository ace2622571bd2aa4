"""All users and email addresses in these tests are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.support import NOW, rows
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import from_rows
from tidemill.workloads.users.statements import (
    AUDITED_FIELDS,
    apply_statements,
    build_audit_trail,
)

USERS = [
    (1, "Ada", "ada@corp.test", "reader", None),
    (2, None, "bo@home.test", "", NOW),
]
DAY = timedelta(days=1)


@pytest.fixture
def users(spark, table):
    table("users").append(from_rows(spark, USERS, SCHEMAS["app_users"]))
    return table("users")


def create_name_updates_df(spark, *changes):
    writes = [
        (write_id, "update", 1, ["full_name"], name, None, None, timestamp, "app")
        for write_id, (name, timestamp) in enumerate(changes)
    ]
    return from_rows(spark, writes, SCHEMAS["user_writes"])


def random_statements(count):
    """Generate random write statements, skewed toward one user and one timestamp."""
    rng = random.Random(4)
    return [
        (
            write_id,
            rng.choice(["update"] * 8 + ["insert", "delete"]),
            rng.choice([1] * 6 + [2, 3, None]),
            rng.sample(list(AUDITED_FIELDS), rng.randrange(4)),
            *rng.choices([None, "", "a", "A"], k=3),
            NOW - DAY * rng.choice([0, 1, 1, 1, 1, 2]),
            "app",
        )
        for write_id in rng.sample(range(10 * count), count)
    ]


def replay_sequentially(statements):
    state = {user: dict(zip(AUDITED_FIELDS, values)) for user, *values in USERS}
    audit, inserted = [], []
    sorted_statements = sorted(
        statements, key=lambda statement: (statement[7], statement[0])
    )
    for write_id, op, user, assigned_fields, *values, _, _ in sorted_statements:
        if op == "insert":
            inserted.append((max(state) + len(inserted) + 1, *values))
        elif op == "update" and user in state:
            for field, value in zip(AUDITED_FIELDS, values, strict=True):
                if field in assigned_fields and state[user][field] != value:
                    audit.append(
                        (write_id, AUDITED_FIELDS[field], state[user][field], value)
                    )
                    state[user][field] = value
    return [
        (user, *fields.values()) for user, fields in state.items()
    ] + inserted, sorted(audit)


@pytest.mark.usefixtures("either_path")
def test_table_and_audit_trail_match_sequential_replay(spark, users):
    records = random_statements(600)
    statements = from_rows(spark, records, SCHEMAS["user_writes"])
    expected_users, expected_audit = replay_sequentially(records)
    updated_users = apply_statements(users.read(), statements)
    audit = build_audit_trail(users.read(), statements)
    assert rows(updated_users, "user_id", *AUDITED_FIELDS) == expected_users
    assert (
        rows(audit, "write_id", "field_changed", "old_value", "new_value")
        == expected_audit
    )

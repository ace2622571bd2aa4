"""Comparing a query's result with its DuckDB statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import without_zone

# Columns of generated ids, which SQL cannot state; they must be filled and unique.
GENERATED_IDS = ("audit_id", "login_id", "record_id")


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in data_dir.glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: Path) -> None:
    """The same columns in the same order, of the same types, and the same bag of rows."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    for name in set(GENERATED_IDS) & set(actual.column_names) - set(
        expected.column_names
    ):
        assert actual[name].null_count == 0
        assert len(actual[name].unique()) == actual.num_rows
        actual = actual.drop_columns(name)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_values_match, found, wanted)), f"{found} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [without_zone(value) for value in row.values()] for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> str:
    return f"{value + 0.0:.8e}" if isinstance(value, float) else repr(value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted

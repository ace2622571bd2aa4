import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, ordered_rows
from tidemill.functions.text import header_name
from tidemill.operators import columns
from tidemill.sources.formats import from_rows

HEADERS = {
    " Sales  (home: thous.) ": "sales_home:_thous",
    "ВЫПЛАТЫ (млн. ед)": "выплаты_млн_ед",
    "Pre-tax_._profit": "pre-tax_profit",
}


def create_df_with_columns(spark, *names):
    return spark.range(1).select(*(F.lit("1").alias(name) for name in names))


def test_column_names_and_header_cells_are_normalized_consistently(spark):
    renamed_df = columns.normalize_column_names(
        create_df_with_columns(spark, *HEADERS), strip_punctuation=True
    )
    assert renamed_df.columns == list(HEADERS.values())
    assert evaluate(spark, header_name, HEADERS) == HEADERS


def test_punctuation_is_preserved_by_default_and_supported_by_cast_columns(spark):
    renamed_df = columns.normalize_column_names(
        create_df_with_columns(spark, "Net Profit (mln.)")
    )
    typed_df = columns.cast_columns(renamed_df, {"net_profit_(mln.)": "int"})
    assert typed_df.dtypes == [("net_profit_(mln.)", "int")]


def test_normalize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="unit_price"):
        columns.normalize_column_names(
            create_df_with_columns(spark, "Unit Price", "unit_price")
        )


def test_cast_columns_nullifies_invalid_values_and_rejects_unknown_types(spark):
    df = from_rows(spark, [["1", "2025-06-01"], ["x", "soon"]], "n string, day string")
    typed_df = columns.cast_columns(df, {"n": "double", "day": "date"})
    assert ordered_rows(typed_df) == [(1.0, date(2025, 6, 1)), (None, None)]
    with pytest.raises(ValueError, match="money"):
        columns.cast_columns(df, {"n": "money"})


def test_nullify_tokens_leaves_other_values_untrimmed(spark):
    df = from_rows(spark, [["   N/A   "], [" n.a "], ["n/a/"]], "cell string")
    result_df = columns.nullify_tokens(df, ["cell"], tokens=["n/a"])
    assert ordered_rows(result_df) == [(None,), (" n.a ",), ("n/a/",)]


def test_insert_defaults_apply_only_to_missing_columns(spark):
    df = from_rows(spark, [[None], [None]], "sent boolean")
    defaults = {"sent": F.lit(False), "tries": F.lit(0)}
    first_row, second_row = ordered_rows(
        columns.add_insert_defaults(df, defaults, id_column="id")
    )
    assert first_row[1:] == (None, 0)
    assert uuid.UUID(first_row[0]) != uuid.UUID(second_row[0])

"""Clean raw string data into typed, complete sales records.

Imputation fills only nulls, and only from values that are neither null nor NaN. Existing values
are never overwritten, and totals are never imputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal, rounded_quotient
from tidemill.operators.columns import (
    cast_columns,
    normalize_column_names,
    nullify_tokens,
)
from tidemill.operators.joins import lookup_join
from tidemill.operators.rows import (
    drop_incomplete,
    filter_computed,
    is_complete,
    least_per_key,
)

TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "payment_method",
    "sale_location",
)
NUMERIC_COLUMNS = ("price_per_unit", "quantity", "total_spent")
REQUIRED_COLUMNS = ("item", *NUMERIC_COLUMNS)


def standardize_sales(raw_df: DataFrame) -> DataFrame:
    """Standardize column names, nulls and types. Invalid values become null; all rows are kept."""
    renamed_df = normalize_column_names(
        raw_df.withColumnRenamed("Location", "Sale Location")
    )
    typed_df = cast_columns(
        renamed_df, {"transaction_date": "date", "discount_applied": "boolean"}
    )
    numeric_exprs = {
        name: _parse_number_or_nan(F.col(name)) for name in NUMERIC_COLUMNS
    }
    return nullify_tokens(typed_df, TEXT_COLUMNS).withColumns(numeric_exprs)


def impute_from_peers(
    sales: DataFrame,
    target: str = "item",
    keys: Sequence[str] = ("category", "price_per_unit"),
) -> DataFrame:
    """Impute nulls in ``target`` with its minimum value among rows with the same ``keys``."""
    lookup_df = least_per_key(sales, keys, target).withColumnRenamed(target, "_peer")
    imputed_value = F.coalesce(target, "_peer")
    return (
        lookup_join(sales, lookup_df, keys)
        .withColumn(target, imputed_value)
        .drop("_peer")
    )


def impute_quantity(sales: DataFrame) -> DataFrame:
    """Impute missing quantities as total / price, rounded to a whole number."""
    return _fill_from_total(sales, "quantity", divisor="price_per_unit", places=0)


def impute_price(sales: DataFrame) -> DataFrame:
    """Impute missing prices as total / quantity, rounded to two decimal places."""
    return _fill_from_total(sales, "price_per_unit", divisor="quantity", places=2)


def repair_sales(sales: DataFrame) -> DataFrame:
    """Run one imputation pass over items, quantities and prices, in that order."""
    return (
        sales.transform(impute_from_peers)
        .transform(impute_quantity)
        .transform(impute_price)
    )


def repair_until_stable(sales: DataFrame) -> DataFrame:
    """Return the result of applying :func:`repair_sales` until it converges.

    One extra pass over the items always reaches the fixed point, so no loop is needed. Quantity and
    price depend on each other, so the first pass imputes all that are recoverable. Imputed prices
    then allow more items to be imputed. Those items are copied from rows with the same category and
    price, so they enable no further imputation.
    """
    return impute_from_peers(repair_sales(sales))


def clean_sales(sales: DataFrame, until_stable: bool = False) -> DataFrame:
    """Impute missing values in typed sales, then drop rows that still lack a required value."""
    repair = repair_until_stable if until_stable else repair_sales
    return drop_incomplete(repair(sales), REQUIRED_COLUMNS)


def get_imputed_values(sales: DataFrame) -> DataFrame:
    """Return one row per imputed value.

    Each row carries its original values through imputation, so no join key is needed.
    """
    audit_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) if name == "item" else F.lit(None)).alias("restored_text"),
            (F.lit(None) if name == "item" else F.col(name)).alias("restored_number"),
            (F.col("_before")[name].isNull() & F.col(name).isNotNull()).alias(
                "_restored"
            ),
        )
        for name in ("item", "quantity", "price_per_unit")
    ]
    return (
        repair_sales(sales.withColumn("_before", F.struct(*REQUIRED_COLUMNS)))
        .select("transaction_id", F.inline(F.array(*audit_structs)))
        .filter("_restored")
        .drop("_restored")
    )


def find_recoverable_totals(sales: DataFrame) -> DataFrame:
    """Return rows with a null total that have both a price and a quantity."""
    missing_total_df = filter_computed(sales, F.col("total_spent").isNull())
    candidates = missing_total_df.select("transaction_id", "price_per_unit", "quantity")
    return filter_computed(
        candidates, F.isnotnull("price_per_unit") & F.isnotnull("quantity")
    )


def build_drop_report(imputed_df: DataFrame) -> DataFrame:
    """Report the count and fraction of rows that cleaning drops after imputation."""
    complete_count = F.count_if(is_complete(imputed_df, REQUIRED_COLUMNS))
    return imputed_df.agg(*build_drop_metrics(F.count("*"), complete_count))


def build_drop_metrics(rows_before: Column, rows_after: Column) -> list[Column]:
    """Build the :func:`build_drop_report` columns from row counts before and after cleaning."""
    return [
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_dropped"),
        F.try_divide(rows_before - rows_after, rows_before).alias("dropped_share"),
    ]


def _parse_number_or_nan(text: Column) -> Column:
    return F.coalesce(parse_decimal(text), F.when(F.trim(text) == "NaN", float("nan")))


def _fill_from_total(
    sales: DataFrame, target: str, divisor: str, places: int
) -> DataFrame:
    quotient = rounded_quotient(F.col("total_spent"), F.col(divisor), places)
    return sales.withColumn(target, F.coalesce(target, F.nanvl(quotient, F.lit(None))))

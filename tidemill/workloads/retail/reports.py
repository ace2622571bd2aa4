"""Reports on cleaned sales. Ranked reports have the columns ``place``, ``label`` and ``amount``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.numbers import (
    amount_mean,
    amount_to_double,
    exact_sum,
    rounded_amount_mean,
    sum_amounts,
    to_amount,
)
from tidemill.operators.ordered import rank_by, with_row_number
from tidemill.operators.reports import top_labels, union_with_label
from tidemill.plans.workspace import materialize

# Grouping column for each report.
_REPORT_LABEL_COLUMNS = {
    "top_categories": "category",
    "top_customers": "customer_id",
    "spend_by_weekday": "day_of_week",
    "spend_by_month": "transaction_month",
    "ticket_by_payment": "payment_method",
    "ticket_by_location": "sale_location",
}


def add_calendar_features(sales: DataFrame) -> DataFrame:
    """Add English weekday and month names and their numbers (Monday = 1)."""
    transaction_date = F.col("transaction_date")
    return sales.withColumns(
        {
            "day_of_week": F.date_format(transaction_date, "EEEE"),
            "transaction_month": F.date_format(transaction_date, "MMMM"),
            "weekday_num": F.weekday(transaction_date) + 1,
            "month_num": F.month(transaction_date),
        }
    )


def aggregate_sales_totals(enriched_sales: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`add_calendar_features` for all six reports in one scan."""
    report = F.col("report")
    measures = {
        "units": to_amount(F.col("quantity")),
        "spent": to_amount(F.col("total_spent")),
        "priced": F.col("total_spent").isNotNull(),
    }
    labels = [
        F.col(name).alias(report_name)
        for report_name, name in _REPORT_LABEL_COLUMNS.items()
    ]
    measure = F.when(report == "top_categories", F.col("units")).otherwise(
        F.col("spent")
    )
    period_num = F.when(report == "spend_by_month", F.col("month_num")).otherwise(
        F.col("weekday_num")
    )
    return (
        enriched_sales.withColumns(measures)
        .unpivot([*measures, "weekday_num", "month_num"], labels, "report", "label")
        .withColumn("figure", measure)
        .groupBy("report", "label")
        .agg(
            sum_amounts(F.col("figure")).alias("total"),
            F.count_if("priced").alias("sales"),
            F.min(period_num).alias("number"),
        )
    )


def top_categories(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by units sold."""
    return _rank_top_k(totals, "top_categories", k)


def top_customers(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total spend."""
    return _rank_top_k(totals, "top_customers", k)


def compute_mean_transaction_values(totals: DataFrame) -> DataFrame:
    """Rank payment methods and locations by mean transaction value, then round to two decimals."""
    total, sale_count = F.col("total"), F.col("sales")
    mean_values = totals.filter(F.col("report").startswith("ticket_")).select(
        "report",
        "label",
        rounded_amount_mean(total, sale_count, 2).alias("amount"),
        amount_mean(total, sale_count).alias("unrounded"),
    )
    # Labels are free text, so their cardinality is unbounded.
    order_by = [F.desc("unrounded"), F.asc_nulls_last("label")]
    ranked = with_row_number(mean_values, "place", order_by, ["report"])
    return ranked.select("report", F.col("place").cast("int"), "label", "amount")


def spend_by_weekday(totals: DataFrame) -> DataFrame:
    """Compute the mean transaction value per weekday, starting with Monday."""
    return _compute_mean_spend_by_period(totals, "spend_by_weekday")


def spend_by_month(totals: DataFrame) -> DataFrame:
    """Compute the mean transaction value per calendar month across all years."""
    return _compute_mean_spend_by_period(totals, "spend_by_month")


def build_sales_reports(enriched_sales: DataFrame) -> DataFrame:
    """Return the union of all six ranked reports, identified by the ``report`` column."""
    totals = materialize(aggregate_sales_totals(enriched_sales))
    return union_with_label(
        {
            "top_categories": top_categories(totals),
            "top_customers": top_customers(totals),
            "spend_by_weekday": spend_by_weekday(totals),
            "spend_by_month": spend_by_month(totals),
        }
    ).unionByName(compute_mean_transaction_values(totals))


def compute_customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Compute each customer's total spend and overall rank."""
    lifetime_value = exact_sum(F.col("total_spent")).alias("lifetime_value")
    customers = sales.groupBy("customer_id").agg(lifetime_value)
    return rank_by(customers, "value_rank", "lifetime_value", spread_by="customer_id")


def _rank_top_k(totals: DataFrame, report_name: str, k: int) -> DataFrame:
    amount = amount_to_double(F.col("total")).alias("amount")
    return top_labels(
        totals.filter(F.col("report") == report_name).select("label", amount), k
    )


def _compute_mean_spend_by_period(totals: DataFrame, report_name: str) -> DataFrame:
    # The unpartitioned window is safe: it has at most 13 rows (12 months plus null).
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("number")))
    mean = amount_mean(F.col("total"), F.col("sales"))
    report_totals = totals.filter(F.col("report") == report_name)
    return report_totals.select(
        row_number.alias("place"), "label", mean.alias("amount")
    )

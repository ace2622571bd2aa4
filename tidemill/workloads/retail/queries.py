"""Named queries over the raw retail sales export."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators.profiling import null_profile
from tidemill.operators.reports import union_with_label
from tidemill.operators.rows import sample_rows
from tidemill.plans.workspace import materialize, new_work_folder
from tidemill.sources.datasets import load
from tidemill.sources.formats import read_csv, write_csv
from tidemill.sources.tables import read_table, write_table
from tidemill.workloads.retail import cleaning, jobs, reports
from tidemill.workloads.retail.cleaning import clean_sales, standardize_sales


def retail_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job on the CSV export and return its six reports."""
    work_dir = new_work_folder(spark, "sales-report")
    jobs.report_sales(
        spark, _write_source_csv(spark, data_dir), work_dir, multi_line=True
    )
    return read_table(spark, f"{work_dir}/reports")


def retail_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export and standardize its column names, nulls and data types."""
    return standardize_sales(read_csv(spark, _write_source_csv(spark, data_dir)))


def retail_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of sales that are complete after one imputation pass."""
    return write_table(
        clean_sales(_load_standardized_sales(spark, data_dir)),
        new_work_folder(spark, "clean-sales"),
    )


def retail_repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete sales after repeated imputation, so imputed prices can also fill items."""
    return clean_sales(
        materialize(_load_standardized_sales(spark, data_dir)), until_stable=True
    )


def retail_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column before and after cleaning."""
    standardized = materialize(_load_standardized_sales(spark, data_dir))
    return union_with_label(
        {
            "typed": null_profile(standardized),
            "clean": null_profile(clean_sales(standardized)),
        },
        "stage",
    )


def retail_restored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each imputed value."""
    return cleaning.get_imputed_values(_load_standardized_sales(spark, data_dir))


def retail_recoverable_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose missing total can be derived from price and quantity."""
    return cleaning.find_recoverable_totals(_load_standardized_sales(spark, data_dir))


def retail_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales dropped because a required value is still missing after imputation."""
    return cleaning.build_drop_report(
        cleaning.repair_sales(_load_standardized_sales(spark, data_dir))
    )


def retail_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with their weekday and month names and numbers."""
    sales = clean_sales(_load_standardized_sales(spark, data_dir))
    return reports.add_calendar_features(
        sales.select("transaction_id", "transaction_date", "total_spent")
    )


def retail_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend and rank."""
    return reports.compute_customer_lifetime_value(
        clean_sales(_load_standardized_sales(spark, data_dir))
    )


def retail_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of the raw rows."""
    return sample_rows(load(spark, data_dir, "retail_transactions"))


def retail_keyed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for a 1% sample of transaction IDs, independent of file layout."""
    return sample_rows(
        load(spark, data_dir, "retail_transactions"), key="transaction_id"
    )


def _load_standardized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_sales(load(spark, data_dir, "retail_transactions"))


def _write_source_csv(spark: SparkSession, data_dir: str) -> str:
    """Write raw sales as CSV with source headers (e.g. ``Price Per Unit``) and return the path."""
    raw_sales = load(spark, data_dir, "retail_transactions")
    path = new_work_folder(spark, "sales-csv")
    write_csv(
        raw_sales.toDF(*(name.replace("_", " ").title() for name in raw_sales.columns)),
        path,
    )
    return path

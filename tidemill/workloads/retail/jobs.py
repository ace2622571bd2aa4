"""ETL job that builds reports from a CSV sales export."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemill.operators.profiling import null_profile
from tidemill.operators.reports import union_with_label
from tidemill.operators.rows import drop_incomplete
from tidemill.plans.concurrent import run_concurrently
from tidemill.sources.formats import read_csv
from tidemill.sources.tables import write_table
from tidemill.workloads.retail.cleaning import (
    REQUIRED_COLUMNS,
    build_drop_metrics,
    repair_sales,
    repair_until_stable,
    standardize_sales,
)
from tidemill.workloads.retail.reports import add_calendar_features, build_sales_reports


def report_sales(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    multi_line: bool = False,
    until_stable: bool = False,
) -> None:
    """Cast, impute and clean a sales CSV, and report on categories, tickets, dates and customers.

    Writes the tables typed, clean, null_profile, dropped and reports. The CSV is parsed only once.
    Set multi_line if fields can contain line breaks, and until_stable to also impute items from
    imputed prices.
    """
    raw_df = read_csv(spark, csv_path, multi_line=multi_line)
    typed_df = write_table(standardize_sales(raw_df), f"{output_dir}/typed")
    imputed_df = (
        repair_until_stable(typed_df) if until_stable else repair_sales(typed_df)
    )
    complete_df = drop_incomplete(imputed_df, REQUIRED_COLUMNS)
    clean_df = write_table(add_calendar_features(complete_df), f"{output_dir}/clean")

    def write_quality_metrics() -> None:
        stages = {"typed": typed_df, "clean": clean_df.select(*typed_df.columns)}
        row_count = F.count("*").alias("row_count")
        profiles = {stage: null_profile(df, row_count) for stage, df in stages.items()}
        profile_df = write_table(
            union_with_label(profiles, "stage"), f"{output_dir}/null_profile"
        )
        drop_metrics = profile_df.agg(
            *build_drop_metrics(F.max("row_count"), F.min("row_count"))
        )
        write_table(drop_metrics, f"{output_dir}/dropped")

    def write_reports() -> None:
        write_table(build_sales_reports(clean_df), f"{output_dir}/reports")

    run_concurrently(spark, [write_quality_metrics, write_reports])

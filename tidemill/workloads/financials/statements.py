"""Parse annual financial statements and compute profit growth ranks and profit bands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import exact_add, rounded_mean
from tidemill.functions.text import header_name, split_literal
from tidemill.operators.columns import cast_columns
from tidemill.operators.joins import lookup_join
from tidemill.operators.ordered import lag_delta, rank_by
from tidemill.operators.rows import filter_computed

# Statement fields and their data types, in CSV column order.
FIELD_TYPES = {
    "fiscal_year": "int",
    "home_sales": "double",
    "sales_abroad": "double",
    "cost_of_sales": "double",
    "gross_profit": "double",
    "dividends": "double",
    "net_profit": "double",
    "current_assets": "double",
    "investing_cash_flow": "double",
    "financing_cash_flow": "double",
    "operating_cash_flow": "double",
    "pretax_profit": "double",
    "standard": "string",
}


def parse_statements(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into typed annual statements, skipping each file's header.

    Header names vary by company, so columns are mapped by position. Spark's CSV reader would
    apply one header to all files and lose the line numbers needed to order restatements.
    Lines that do not begin with a year, such as footnotes, are skipped.
    """
    raw_df = (
        _with_header_line_no(lines)
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("cells", split_literal(F.col("line_text"), ","))
        .withColumns(
            {name: F.get("cells", idx) for idx, name in enumerate(FIELD_TYPES)}
        )
    )
    typed_df = cast_columns(raw_df, FIELD_TYPES).select(
        "file_name", "line_no", *FIELD_TYPES
    )
    return filter_computed(typed_df, F.col("fiscal_year").isNotNull())


def unpivot_measures(lines: DataFrame) -> DataFrame:
    """Unpivot statements to one row per year and ``measure``, named from each file's header."""
    measure_structs = [
        F.struct(
            F.lit(idx + 1).alias("field_no"),
            "fiscal_year",
            F.get("header", idx).alias("measure"),
            F.col(name).alias("amount"),
        )
        for idx, (name, data_type) in enumerate(FIELD_TYPES.items())
        if data_type == "double"
    ]
    names = F.transform(split_literal(F.col("line_text"), ","), header_name).alias(
        "header"
    )
    headers = (
        _with_header_line_no(lines)
        .filter("line_no = header_no")
        .select("file_name", names)
    )
    statements = lookup_join(parse_statements(lines), headers, ["file_name"], "inner")
    return statements.select(
        "file_name", "line_no", F.inline(F.array(*measure_structs))
    )


def rank_profit_growth(statements: DataFrame) -> DataFrame:
    """Compute the net profit change from the previous statement and rank it within each company."""
    growth_df = lag_delta(
        statements.select("file_name", "line_no", "fiscal_year", "net_profit"),
        "net_profit",
        order_by=["fiscal_year", "line_no"],
        partition_by=["file_name"],
    ).withColumnsRenamed({"previous": "previous_profit", "change": "profit_change"})
    ranked_df = rank_by(
        growth_df, "growth_rank", "profit_change", "line_no", partition_by=["file_name"]
    )
    return ranked_df.withColumn("growth_rank", F.col("growth_rank").cast("int"))


def summarize_profit_bands(
    statements: DataFrame, low_threshold: float = 1000, high_threshold: float = 5000
) -> DataFrame:
    """Compute the year count and mean total sales per company and net profit band."""
    profit = F.col("net_profit")
    band = (
        F.when(profit > high_threshold, "high")
        .when(profit > low_threshold, "medium")
        .when(profit > 0, "low")
        .when(profit == 0, "zero")
        .when(profit < 0, "loss")
    )
    return (
        statements.withColumn(
            "sales", exact_add(F.col("home_sales"), F.col("sales_abroad"))
        )
        .groupBy("file_name", band.alias("profit_band"))
        .agg(
            F.count("*").alias("year_count"),
            rounded_mean(F.col("sales"), 2).alias("mean_total_sales"),
        )
    )


def _with_header_line_no(lines: DataFrame) -> DataFrame:
    header_positions = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no")
    )
    return lookup_join(lines, header_positions, ["file_name"], "inner")

"""Synthetic user dimension for dashboards, generated from row numbers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import timestamp_literal

# Countries are assigned round-robin to blocks of consecutive users.
COUNTRIES = ("USA", "Canada", "Germany", "France", "UK")


def generate_user_dimension(
    spark: SparkSession,
    num_users: int,
    as_of: datetime,
    users_per_country: int = 200,
    users_per_day: int = 20,
) -> DataFrame:
    """Generate users with sequential IDs, backdating ``created_at`` from ``as_of`` by whole days."""
    row_index = F.col("id")
    country_index = F.floor(row_index / users_per_country) % len(COUNTRIES)
    account_age = F.make_dt_interval(F.floor(row_index / users_per_day).cast("int"))
    return spark.range(num_users).select(
        (row_index + 1).alias("user_id"),
        F.concat(F.lit("User_"), row_index.cast("string")).alias("user_name"),
        F.get(F.lit(list(COUNTRIES)), country_index.cast("int")).alias("country"),
        (timestamp_literal(as_of) - account_age).alias("created_at"),
    )

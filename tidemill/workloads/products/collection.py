"""Parse product documents into rows and query them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import exact_mean
from tidemill.operators.documents import parse_json_arrays, extract_json_leaves
from tidemill.operators.joins import semi_join

# Fields extracted as columns. All other fields are preserved in the raw document.
PRODUCT_SCHEMA = """struct<
    name: string, type: string, price: double, country: string, available: boolean,
    vintage: bigint, region: string, grape: array<string>,
    rating: struct<sommelier: double, users: array<bigint>>,
    volume: double, abv: double, tags: array<string>, age: bigint
>"""


def parse_product_files(lines: DataFrame) -> DataFrame:
    """Parse numbered lines from files that each contain a JSON array of products."""
    return parse_json_arrays(lines, PRODUCT_SCHEMA)


def extract_products(parsed_df: DataFrame) -> DataFrame:
    """Return products from valid files, with a column per schema field and the raw ``document``."""
    documents = parsed_df.filter(F.col("doc_no").isNotNull())
    return documents.select("file_name", "doc_no", "body.*", "document")


def find_unreadable_files(
    parsed_df: DataFrame, lines: DataFrame, empty_files: DataFrame
) -> DataFrame:
    """List files that are not JSON arrays of objects: ``file_name``, ``line_count``, ``reason``."""
    text = F.btrim("line_text", F.lit(" \t"))
    nonblank_line_no = F.when(text != "", F.col("line_no"))
    has_array_start = F.min(F.when(text.startswith("["), nonblank_line_no)).eqNullSafe(
        F.min(nonblank_line_no)
    )
    has_array_end = F.max(F.when(text.endswith("]"), nonblank_line_no)).eqNullSafe(
        F.max(nonblank_line_no)
    )
    reason = (
        F.when(F.count(nonblank_line_no) == 0, "it is blank")
        .when(~has_array_start, "it does not begin with an array")
        .when(~has_array_end, "it is cut short, or goes on after the array")
        .otherwise("it is malformed, or has an element that is no object")
    )
    invalid_files = parsed_df.filter(F.col("doc_no").isNull())
    return (
        semi_join(lines, invalid_files, ["file_name"])
        .unionByName(empty_files.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.count("line_no").alias("line_count"), reason.alias("reason"))
    )


def explode_product_fields(products: DataFrame) -> DataFrame:
    """Return one row per leaf value in the raw documents, including fields not in the schema."""
    return products.select(
        "file_name", "doc_no", F.inline(extract_json_leaves(F.col("document")))
    )


def flatten_products(products: DataFrame) -> DataFrame:
    """Flatten products into descriptively named columns for tools that cannot show nested data."""
    column_mapping = {
        "document": [],
        "name": [F.col("name").alias("product_name")],
        "type": [F.col("type").alias("product_type")],
        "rating": [
            F.col("rating.sommelier").alias("sommelier_rating"),
            F.col("rating.users").alias("user_ratings"),
        ],
    }
    return products.select(
        *(col for name in products.columns for col in column_mapping.get(name, [name]))
    )


def get_price_list(products: DataFrame) -> DataFrame:
    """Return the name and price of every product, regardless of availability."""
    return products.select(F.col("name").alias("product_name"), "price")


def filter_top_rated_products(
    products: DataFrame, product_type: str = "wine", min_rating: float = 4.5
) -> DataFrame:
    """Return products of the given type with a sommelier rating above ``min_rating``."""
    return products.filter(
        (F.col("type") == product_type) & (F.col("rating.sommelier") > min_rating)
    )


def compute_mean_price_by_country(
    products: DataFrame, product_type: str = "beer"
) -> DataFrame:
    """Compute the mean price per country for the given product type, highest first."""
    return (
        products.filter(F.col("type") == product_type)
        .groupBy("country")
        .agg(exact_mean(F.col("price")).alias("mean_price"))
        .orderBy(F.desc_nulls_last("mean_price"))
    )


def get_distinct_countries(products: DataFrame) -> DataFrame:
    """Return the distinct non-null countries of origin."""
    return products.select("country").dropna().distinct()

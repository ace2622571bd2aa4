"""Jobs that reload, update and report on the stored product collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.mutation import delete_where, update_first
from tidemill.plans.workspace import materialize
from tidemill.sources.lines import number_lines, read_lines
from tidemill.sources.named_files import list_files
from tidemill.sources.tables import StoredTable, write_table, write_tables
from tidemill.workloads.products.collection import (
    get_distinct_countries,
    extract_products,
    compute_mean_price_by_country,
    parse_product_files,
    get_price_list,
    explode_product_fields,
    filter_top_rated_products,
    find_unreadable_files,
)


def reload_products(input_dir: str, collection: StoredTable, report_dir: str) -> None:
    """Overwrite the collection with the documents in a directory of JSON array files.

    Every document is stored in full, regardless of its schema. Unreadable files are skipped
    entirely and listed in the table unreadable_files.
    """
    spark = collection.spark
    lines = number_lines(read_lines(spark, input_dir))
    parsed_df = materialize(parse_product_files(lines))
    collection.replace(extract_products(parsed_df))
    empty_files = list_files(spark, input_dir).filter(F.col("size_bytes") == 0)
    write_table(
        find_unreadable_files(parsed_df, lines, empty_files),
        f"{report_dir}/unreadable_files",
    )


def list_product_fields(products: DataFrame) -> DataFrame:
    """List every stored leaf value with its path and type, including fields not in the schema."""
    return explode_product_fields(products)


def revise_products(
    collection: StoredTable,
    report_dir: str,
    product_name: str,
    price: float,
    stock: int = 100,
) -> None:
    """Reprice the first product with the given name, set stock on all, and delete unavailable ones.

    Writes a new version of the collection, and the deleted document count to the table deleted.
    """
    version = collection.version()
    repriced_df = update_first(
        collection.read(version),
        F.col("name") == product_name,
        key=["file_name", "doc_no"],
        assignments={"price": F.lit(price)},
    )
    retained_df, deleted_df = delete_where(
        repriced_df.withColumn("stock", F.lit(stock)), ~F.col("available")
    )
    write_table(
        deleted_df.agg(F.count("*").alias("deleted_documents")), f"{report_dir}/deleted"
    )
    collection.replace(retained_df, version=version)


def report_products(
    products: DataFrame,
    output_dir: str,
    rated_type: str = "wine",
    min_rating: float = 4.5,
    priced_type: str = "beer",
) -> None:
    """Report prices, countries of origin, and the top-rated products of a given type.

    Writes the tables price_list, countries, top_rated and mean_prices.
    """
    write_tables(
        output_dir,
        {
            "price_list": get_price_list(products),
            "countries": get_distinct_countries(products),
            "top_rated": filter_top_rated_products(products, rated_type, min_rating),
            "mean_prices": compute_mean_price_by_country(products, priced_type),
        },
    )

"""Named queries over the archived product document files."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.plans.workspace import new_work_folder
from tidemill.sources.datasets import read_archived_lines, restore_files
from tidemill.sources.tables import StoredTable, read_table
from tidemill.workloads.products import collection, jobs
from tidemill.workloads.products.collection import flatten_products


def product_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload products, update price and stock, delete unavailable ones, and return the result."""
    products, work_dir = _load_new_collection(spark, data_dir)
    jobs.revise_products(products, work_dir, "Velmora Amber", 2.99)
    return flatten_products(products.read())


def products_load_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leaf value in the reloaded collection, including fields not in the schema."""
    products, _ = _load_new_collection(spark, data_dir)
    return jobs.list_product_fields(products.read())


def products_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files rejected by a reload, with their line counts and reject reasons."""
    _, work_dir = _load_new_collection(spark, data_dir)
    return read_table(spark, f"{work_dir}/unreadable_files")


def products_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and price of every product."""
    return collection.get_price_list(_load_products(spark, data_dir))


def products_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wines with a sommelier rating above 4.5."""
    wines = flatten_products(
        collection.filter_top_rated_products(_load_products(spark, data_dir))
    )
    return wines.select(
        "file_name", "doc_no", "product_name", "sommelier_rating", "price", "country"
    )


def products_mean_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean beer price per country, highest first."""
    return collection.compute_mean_price_by_country(_load_products(spark, data_dir))


def products_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries of origin."""
    return collection.get_distinct_countries(_load_products(spark, data_dir))


def _load_new_collection(spark: SparkSession, data_dir: str) -> tuple[StoredTable, str]:
    """Load the files into a new collection and return it along with the report directory."""
    work_dir = new_work_folder(spark, "catalog")
    products = StoredTable(spark, f"{work_dir}/products")
    jobs.reload_products(restore_files(spark, data_dir, "products"), products, work_dir)
    return products, work_dir


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = collection.parse_product_files(
        read_archived_lines(spark, data_dir, "products")
    )
    return collection.extract_products(parsed_df)

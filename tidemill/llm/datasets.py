"""Corpus table loaders and defaults shared by the named queries and the pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.mixing import Mix, list_sources, mix_sources
from tidemill.session import get_size_setting_bytes
from tidemill.sources.datasets import get_table_path
from tidemill.sources.folders import is_file, stored_bytes
from tidemill.sources.formats import read_parquet

_SOURCE_WEIGHTS = (3, 1, 2)
_MIX_SCALE = 1.5
_MIX_EPOCHS = 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table such as ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return read_parquet(spark, get_table_path(data_dir, table_name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Processing text costs far more than reading it, so a single file that is too small for Spark to
    split is repartitioned across all cores.
    """
    path = get_table_path(data_dir, "documents")
    docs_df = load(spark, data_dir, "documents")
    max_partition_bytes = get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if is_file(spark, path) and stored_bytes(spark, path) <= max_partition_bytes:
        return docs_df.repartition(spark.sparkContext.defaultParallelism)
    return docs_df


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``labels`` table, excluding the holdout set."""
    return load(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def build_standard_mix(docs_df: DataFrame, size: Column | None = None) -> Mix:
    """Build a mix of 1.5x the corpus, with at most two epochs and cyclic source weights 3, 1, 2."""
    weights = dict(zip(list_sources(docs_df), cycle(_SOURCE_WEIGHTS), strict=False))
    return mix_sources(
        docs_df, weights, scale=_MIX_SCALE, max_epochs=_MIX_EPOCHS, size=size
    )

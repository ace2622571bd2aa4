"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
Every stage except the last preserves its input columns, including any extra ones.
An empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.datasets import (
    load_documents,
    build_standard_mix,
    load_training_labels,
)
from tidemill.llm.expressions import pack_row, unpack_row
from tidemill.llm.mixing import word_count
from tidemill.llm.pii import redact_personal_data
from tidemill.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    filter_by_quality_score,
)
from tidemill.llm.sentence_pieces import encode_documents
from tidemill.llm.simhash import drop_near_duplicates
from tidemill.plans.workspace import materialize_to_files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop documents that score below 0.3.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If no
    documents are labelled, all are kept.
    """
    model = fit_quality_model(
        compute_document_statistics(docs), load_training_labels(spark, sf_dir)
    )
    return filter_by_quality_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster of near-duplicates.

    Documents are linked when their SimHashes (three-word shingles) differ by at most three bits.
    Null, empty and blank texts form one cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights and return the documents in shuffled order.

    A document may be dropped or appear twice. A null source is treated as a separate source, and
    rows with the same id are sampled together.
    """
    packed_df = pack_row(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_row(build_standard_mix(packed_df, word_count(F.col("row.text"))).rows)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with SentencePiece token ids, verified by decoding. Null text yields no ids."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_files(stage(spark, docs, sf_dir), name)
    return docs

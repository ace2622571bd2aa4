"""Named queries that each run one operator on a table in a data directory and report results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.chat import rotate_perspectives
from tidemill.llm.datasets import (
    is_held_out,
    load,
    load_documents,
    build_standard_mix,
    load_training_labels,
)
from tidemill.llm.mixing import word_count
from tidemill.llm.neighbours import build_index, search
from tidemill.llm.pii import find_personal_data
from tidemill.llm.quality import (
    KEEP_THRESHOLD,
    compute_document_statistics,
    fit_quality_model,
)
from tidemill.llm.repeats import remove_repeats
from tidemill.llm.sentence_pieces import encode_documents
from tidemill.llm.simhash import near_duplicate_groups
from tidemill.llm.token_shards import read_token_shards, write_token_shards
from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import materialize, new_work_folder

_COUNTED_KINDS = ["email", "ip", "card", "phone"]


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation from each participant's perspective, with its loss mask."""
    return rotate_perspectives(load(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    doc_stats = compute_document_statistics(load_documents(spark, data_dir))
    model = fit_quality_model(doc_stats, load_training_labels(spark, data_dir))
    return doc_stats.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = load(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with parity and round-trip checks."""
    encoded = encode_documents(load_documents(spark, data_dir))
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and its sampled word count."""
    docs = load_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mix = build_standard_mix(sizes, F.col("size"))
    doc_key = F.struct("source", "doc_id").alias("document")
    draws = mix.rows.groupBy(doc_key).agg(F.count_distinct("epoch").alias("draws"))
    targets = F.broadcast(mix.targets.withColumnRenamed("source", "name"))
    sampled_words = F.col("size") * F.coalesce("draws", F.lit(0))
    return (
        lookup_join(sizes.select("*", doc_key), draws, ["document"])
        .join(targets, F.col("source").eqNullSafe(F.col("name")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of the four most common kinds."""
    annotated_docs = find_personal_data(load_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    return annotated_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each sequence's location and hash."""
    folder = new_work_folder(spark, "token-shards")
    layout = write_token_shards(load_documents(spark, data_dir), folder)
    remaining_tokens = layout.n_tokens - F.col("sequence_no") * layout.sequence_length
    return read_token_shards(spark, folder).select(
        "slot",
        F.floor(F.col("slot") / layout.shard_sequences).alias("shard"),
        (F.col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        "sequence_no",
        F.least(remaining_tokens, F.lit(layout.sequence_length)).alias("n_tokens"),
        F.sha2("tokens", 256).alias("tokens_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from deduplicating substrings of at least 100 bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(
        load_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

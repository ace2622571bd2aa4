"""CLI commands for the corpus operators, including wrappers for multi-step operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemill.llm import neighbours, quality
from tidemill.llm.chat import rotate_perspectives
from tidemill.llm.mixing import mix_sources
from tidemill.llm.pii import find_personal_data, redact_personal_data
from tidemill.llm.repeat_groups import find_repeats
from tidemill.llm.repeats import remove_repeats
from tidemill.llm.sentence_pieces import decode_documents, encode_documents
from tidemill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tidemill.llm.token_shards import read_token_shards, write_token_shards
from tidemill.llm.winnowing import fingerprint_documents


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, keep_from: float = quality.KEEP_THRESHOLD
) -> DataFrame:
    """Train a model on (doc_id, quality) labels and keep the documents predicted to be good."""
    model = quality.fit_quality_model(quality.compute_document_statistics(docs), labels)
    return quality.filter_by_quality_score(docs, model, keep_from=keep_from)


def search_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.97
) -> DataFrame:
    """Index a (vec_id, embedding) table and find each query's top k matches by inner product."""
    index = neighbours.build_index(vectors)
    return neighbours.search(index, queries, k, target_recall=target_recall)


def mix(
    docs: DataFrame,
    weights: Sequence[str],
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Mix documents into shuffled shards using source weights such as books=3 web=1."""
    parsed_weights = (weight.rpartition("=") for weight in weights)
    source_weights = {source: float(weight) for source, _, weight in parsed_weights}
    return mix_sources(
        docs, source_weights, scale=scale, max_epochs=max_epochs, seed=seed
    ).rows


COMMANDS = (
    rotate_perspectives,
    filter_by_quality,
    search_neighbours,
    fingerprint_documents,
    near_duplicate_groups,
    drop_near_duplicates,
    find_repeats,
    remove_repeats,
    find_personal_data,
    redact_personal_data,
    mix,
    encode_documents,
    decode_documents,
    write_token_shards,
    read_token_shards,
)

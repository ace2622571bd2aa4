"""Check the named queries on the test tables against plain Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_connected_components, reference_simhash
from tests.support import rows
from tidemill.llm import queries
from tidemill.llm.pii import find_spans
from tidemill.plans.inspection import summarize_plan


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def stored(folder):
    def read_rows(table_name, *columns):
        table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
        return sorted(tuple(row.values()) for row in table.to_pylist())

    return read_rows


@pytest.fixture
def run(spark, folder):
    def run_query(query, *columns, data_dir=folder):
        df = query(spark, str(data_dir))
        assert not summarize_plan(df).hazards
        return rows(df, *columns)

    return run_query


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_each_non_system_turn_has_loss_span_in_exactly_one_perspective(run, stored):
    perspectives = run(
        queries.chat_perspectives, "conv_id", "perspective", "text", "loss_spans"
    )
    actual = [
        (*key, text[span["start"] : span["end"]])
        for *key, text, spans in perspectives
        for span in spans
    ]
    turns = stored("conversations", "conv_id", "role", "text")
    expected = [
        (conv_id, role, f"{text}<|im_end|>")
        for conv_id, role, text in turns
        if role != "system"
    ]
    assert Counter(actual) == Counter(expected)


def test_quality_is_predicted_for_held_out_documents(run, data_root):
    scores = run(queries.quality_scores, data_dir=data_root / "sf0.01")
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pylist()
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, _, _ in scores
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scores)
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scores if is_held_out
    }
    for label in (0, 1):
        ids = [row["doc_id"] for row in labels if row["quality"] == label]
        assert (
            np.mean([held_out[doc_id] == label for doc_id in ids if doc_id in held_out])
            >= 0.9
        )


def test_nearest_neighbours_meet_recall_target(run, stored):
    ids, vectors = map(
        np.array, zip(*stored("embeddings", "vec_id", "embedding"), strict=True)
    )
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[i], ids[j]) for i in query_indices for j in np.argsort(-scores[i])[:20]
    }
    actual = run(queries.nearest_neighbours, "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_every_document_passes_parity_and_round_trip_checks(run, stored):
    actual = run(queries.piece_encodings, "doc_id", "parity", "round_trip")
    assert actual == [
        (doc_id, True, True) for (doc_id,) in stored("documents", "doc_id")
    ]


def test_source_mix_meets_targets_with_whole_documents(run, stored):
    mix_rows = run(queries.source_mix)
    texts = stored("documents", "doc_id", "text")
    assert [row[:2] for row in mix_rows] == [
        (doc_id, len(text.encode().split())) for doc_id, text in texts
    ]
    sources = sorted(
        {(source, size, target) for _, _, size, target, _, source in mix_rows}
    )
    assert sum(row[2] for row in sources) == pytest.approx(
        1.5 * sum(row[1] for row in mix_rows)
    )
    tokens_per_weight = max(
        target / (3, 1, 2)[i % 3] for i, (_, _, target) in enumerate(sources)
    )
    for i, (source, size, target) in enumerate(sources):
        doc_sizes, sampled_sizes = zip(
            *((row[1], row[4]) for row in mix_rows if row[5] == source), strict=True
        )
        assert size == sum(doc_sizes)
        assert target == pytest.approx(
            min(2 * size, tokens_per_weight * (3, 1, 2)[i % 3])
        )
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2
    assert all(row[4] in (0, row[1], 2 * row[1]) for row in mix_rows)


def test_simhash_components_match_all_pairs_reference(run, stored):
    hashes = {
        doc_id: reference_simhash(text)
        for doc_id, text in stored("documents", "doc_id", "text")
    }
    close_pairs = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(close_pairs)
    assert run(queries.simhash_components) == [
        (doc_id, f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in hashes
    ]


def test_pii_spans_are_counted_and_listed(run, stored):
    kinds = ["email", "ip", "card", "phone"]
    expected = []
    for doc_id, text in stored("documents", "doc_id", "text"):
        spans = {
            f"{kind}:{start}:{end}": kind for kind, start, end, _ in find_spans(text)
        }
        counted_spans = ",".join(span for span, kind in spans.items() if kind in kinds)
        counts = map(list(spans.values()).count, kinds)
        expected.append(
            (doc_id, *counts, sha256(counted_spans.encode()), ",".join(spans))
        )
    assert run(queries.personal_data_spans) == expected and any(
        row[-1] for row in expected
    )


def test_each_sequence_is_assigned_exactly_one_slot(run):
    slots, offsets, sequence_numbers, token_counts = zip(
        *run(queries.training_shards, "slot", "byte_offset", "sequence_no", "n_tokens"),
        strict=True,
    )
    assert (
        list(slots) == sorted(sequence_numbers) == list(range(len(slots)))
        and slots != sequence_numbers
    )
    assert offsets[:2] == (0, 4_096) and sorted(token_counts)[1:] == [2_048] * (
        len(slots) - 1
    )


def test_repeat_removal_matches_sliding_window_reference(run, stored):
    texts = stored("documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    assert run(queries.repeat_removal) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, spans, retained_bytes in reference_remove_repeats(texts, 100)
    ]

"""The corrupted texts and the email address in these tests are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tidemill.llm.sentence_pieces import decode_documents
from tidemill.plans.workspace import materialize_to_files
from tidemill.sources.formats import from_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_document(doc_id, text, source="web"):
    return doc_id, text, None, source, text and len(text)


def ordinary(number):
    text = generate_text(number, 30 + number)
    return make_document(
        number, text if number % 5 else text.replace(" ", "$$$ "), "abcd"[number % 4]
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(doc_id, int(doc_id % 5 > 0), 0) for doc_id in range(200)]
    labels_df = from_rows(spark, labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def ids(docs):
    return Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    pii_text = f"{generate_text('mail', 80)} ann@example.org"
    input_rows = [
        *map(ordinary, range(200)),
        make_document(201, generate_text(1, 31)),
        make_document(202, pii_text),
    ]
    docs = from_rows(spark, input_rows, SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        outputs[name] = docs = materialize_to_files(stage(spark, docs, data_dir), name)
        assert docs.dtypes == from_rows(spark, [], SCHEMA).dtypes
    high_quality_ids = [doc_id for doc_id in range(200) if doc_id % 5]
    assert ids(outputs["quality"]) == Counter([*high_quality_ids, 201, 202])
    assert ids(outputs["near_duplicates"]) == Counter([*high_quality_ids, 202])
    redacted_df = outputs["personal_data"].exceptAll(outputs["near_duplicates"])
    assert rows(redacted_df) == [
        make_document(202, pii_text.replace("ann@example.org", "[EMAIL]"))
    ]
    word_counts = {
        name: sum(len(row[1].split()) for row in rows(docs))
        for name, docs in outputs.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["personal_data"], rel=0.01
    )

    decoded_df = decode_documents(corpus_pipeline.run(spark, data_dir))
    assert rows(decoded_df, "doc_id", "text") == rows(
        outputs["mixing"], "doc_id", "text"
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality", 6),
        ("near_duplicates", 3),
        ("personal_data", 6),
        ("mixing", None),
        ("tokens", 6),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    duplicate_row = make_document(300, generate_text(0, 40), None)
    edge_case_rows = [
        duplicate_row,
        duplicate_row,
        (None,) * 5,
        (301, "", "", "", 0),
        make_document(302, " "),
    ]
    docs = from_rows(
        spark, [*edge_case_rows, make_document(303, generate_text(1, 100_000))], SCHEMA
    )
    docs = with_conflicting_columns(docs, "shard", "epoch", "score", "fingerprint")
    result = materialize_to_files(stage(spark, docs, data_dir), name)
    assert_conflicting_columns_preserved(result)
    assert name == "tokens" or result.columns == docs.columns
    assert result.count() == n_rows if n_rows else ids(result)[300] == 4
    assert not rows(stage(spark, docs.limit(0), data_dir))

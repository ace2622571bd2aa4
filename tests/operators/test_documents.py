"""Test the JSON operators against Python's JSON parser. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import ordered_rows, rows
from tidemill.operators.documents import (
    split_at_document_boundaries,
    decode_json,
    parse_json_arrays,
)
from tidemill.plans.inspection import summarize_plan
from tidemill.sources.formats import from_rows

# Each payload closes brackets that it did not open, and then opens new ones.
INJECTION_PAYLOADS = [
    '{"n":1}],"x":[1',
    '{"n":2}],"complete":true} junk',
    '{"n":3}],"body":[{"n":4}',
    '{"n":5},{"end":true}],"x":[1',
    '[{"n":6}]],"z":[1',
]


def corrupt_text(text: str, rng: random.Random) -> str:
    """Randomly truncate the text, delete one character or insert one character."""
    pos = rng.randrange(len(text) + 1)
    char = rng.choice('{}[],:"\\x')
    return rng.choice(
        [text[:pos], text[:pos] + text[pos + 1 :], text[:pos] + char + text[pos:]]
    )


def parsed_or_none(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_decode_json_accepts_only_well_formed_objects(spark):
    rng = random.Random(2)
    valid = json.dumps(
        {"n": 1, "s": 'a"}', "in": {"l": [{"x": 1.5}, {}], "t": True}, "more": [[]]}
    )
    invalid = ["null", "[]", "{}{}", "{},{}", "", *INJECTION_PAYLOADS]
    texts = sorted({valid, *invalid, *(corrupt_text(valid, rng) for _ in range(3_000))})
    schema = (
        "struct<n: int, s: string, in: struct<l: array<struct<x: double>>, t: boolean>>"
    )
    decoded_df = decode_json(
        from_rows(spark, [[t] for t in texts], "text string"), "text", schema
    )
    assert rows(decoded_df, "text") == [
        (t,) for t in texts if isinstance(parsed_or_none(t), dict)
    ]


def test_type_mismatch_nullifies_only_the_affected_field(spark):
    df = from_rows(spark, [['{"a": "x", "b": 2}'], ['{"a": 1, "b":']], "text string")
    decoded_df = decode_json(df, "text", "struct<a: int, b: int>", keep_malformed=True)
    assert ordered_rows(decoded_df, "body") == [({"a": None, "b": 2},), (None,)]


def test_filters_on_body_do_not_reparse_json(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("text"))
    decoded_df = decode_json(df, "text", "struct<a: int, b: int>")
    plan = summarize_plan(
        decoded_df.filter("body.a > 1 AND body.b > 1").select("body.*")
    )
    assert plan.text.count("from_json(StructField(body") == 1


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 90, 0], ids=["whole", "mixed", "in pieces"]
)
def test_json_array_files_are_never_partially_loaded(spark, whole_file_bytes):
    rng = random.Random(3)
    documents = [
        {"n": 1, "s": '] "{'},
        {},
        {"n": 3, "l": [{"n": 9}, {"n": 9}]},
        {"n": 4},
    ]
    layouts = [
        json.dumps(documents),
        json.dumps(documents, indent=1),
        "[\n" + ",\n".join(map(json.dumps, documents)) + "\n]\n",
        "\n[" + "\n,\n".join(map(json.dumps, documents)) + "]",
        "[" + "\n, ".join(map(json.dumps, documents)) + "]",
        "[" + ", ".join(json.dumps(doc, indent=1) for doc in documents) + "]",
    ]
    texts = [
        *layouts,
        "[\n]",
        "[\n{},\n1,\n{}]",
        "[\n{}\n]\n[\n{}\n]",
        "[\n{},\n]",
        "{\n{}\n}",
    ]
    texts += INJECTION_PAYLOADS + [
        corrupt_text(rng.choice(layouts), rng) for _ in range(400)
    ]
    lines = [
        (f"{file_no:03}", line_no * 3_000, line)
        for file_no, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    ]
    df = from_rows(spark, lines, "file_name string, line_no bigint, line_text string")

    expected = []
    for file_no, parsed in enumerate(map(parsed_or_none, texts)):
        if isinstance(parsed, list) and all(isinstance(doc, dict) for doc in parsed):
            expected += [
                (f"{file_no:03}", n, doc.get("n")) for n, doc in enumerate(parsed, 1)
            ]
        else:
            expected.append((f"{file_no:03}", None, None))
    result_df = parse_json_arrays(df, "struct<n: int>", whole_file_bytes)
    assert rows(result_df, "file_name", "doc_no", "body.n") == expected
    first_file_rows = rows(result_df.filter("file_name = '000'"), "doc_no", "document")
    assert [json.loads(text) for _, text in first_file_rows] == documents


@pytest.mark.parametrize("between", ["\n}, {\n", "}\n, {", "},{"])
def test_json_array_is_split_at_document_boundaries_regardless_of_formatting(
    spark, between
):
    text = (
        "[{"
        + between.join(f'"n": {n}, "s": "}}, {{", "in": {{}}' for n in range(201))
        + "}]"
    )
    lines = [("a", line_no, line) for line_no, line in enumerate(text.split("\n"))]
    df = from_rows(spark, lines, "file_name string, line_no bigint, line_text string")
    assert split_at_document_boundaries(df).count() == 1 + 201
    result_df = parse_json_arrays(df, "struct<n: int>", whole_file_bytes=0)
    assert rows(result_df, "doc_no", "body.n") == [(n + 1, n) for n in range(201)]

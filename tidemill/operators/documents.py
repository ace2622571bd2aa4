"""Parse JSON text into typed rows: one object per row, or one array of objects per file."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.json import try_parse_json, extract_json_values
from tidemill.operators.joins import anti_join, lookup_join, semi_join
from tidemill.operators.ordered import block_id, with_running_aggregate
from tidemill.plans.workspace import materialize

# Files up to this size are reassembled and parsed in a single task.
WHOLE_FILE_BYTES = 8 * 2**20

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# Matches a line up to the next opening brace outside a string literal.
_FRAGMENT_PATTERN = rf"(?s)(?=.)\{{?(?:{_STRING_LITERAL}|[^{{])*+"


def decode_json(
    df: DataFrame, json_col: str, struct_type: str, *, keep_malformed: bool = False
) -> DataFrame:
    """Parse ``json_col`` into a ``body`` struct column, once per row. Supports streaming.

    Rows that do not contain exactly one well-formed object are dropped, or get a null body if
    ``keep_malformed`` is set. Missing fields and fields of the wrong type are null.
    """
    parsed_df = df.withColumn("body", try_parse_json(F.col(json_col), struct_type))
    explode = F.explode_outer if keep_malformed else F.explode
    return parsed_df.withColumn("body", explode(extract_json_values(F.col("body"))))


def parse_json_arrays(
    lines_df: DataFrame, struct_type: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse files, given as numbered lines, that each contain one JSON array of objects.

    Returns ``file_name``, a 1-based ``doc_no``, the typed ``body`` and the full ``document`` as
    JSON. A file that is not such an array yields a single row with a null ``doc_no``. Files larger
    than ``whole_file_bytes`` are split at document boundaries, regardless of formatting, and parsed
    in parallel.
    """
    sizes_df = lines_df.groupBy("file_name").agg(
        F.sum(F.octet_length("line_text") + 1).alias("bytes")
    )
    large_files_df = sizes_df.filter(F.col("bytes") > whole_file_bytes)
    if large_files_df.isEmpty():
        return _parse_whole_files(lines_df, struct_type)
    small_file_docs_df = _parse_whole_files(
        anti_join(lines_df, large_files_df, ["file_name"]), struct_type
    )
    return small_file_docs_df.unionByName(
        _parse_in_chunks(
            semi_join(lines_df, large_files_df, ["file_name"]), struct_type
        )
    )


def split_at_document_boundaries(lines_df: DataFrame) -> DataFrame:
    """Split files before each depth-1 object into chunks with ``text`` and a position, ``place``.

    JSON strings cannot contain raw line breaks, so structural braces can be found line by line.
    """
    terminated_line = F.concat("line_text", F.lit("\n"))
    parts = F.posexplode(
        F.regexp_extract_all(terminated_line, F.lit(_FRAGMENT_PATTERN), 0)
    )
    structural_text = F.regexp_replace("text", _STRING_LITERAL, "")
    open_count = F.regexp_count(structural_text, F.lit(r"[\[{]"))
    close_count = F.regexp_count(structural_text, F.lit(r"[\]}]"))
    fragments_df = lines_df.select(
        "file_name", "line_no", parts.alias("part", "text")
    ).select(
        "file_name",
        F.struct("line_no", "part").alias("place"),
        "text",
        (open_count - close_count).alias("deepens"),
    )
    depth_df = materialize(
        _with_running_aggregate_per_file(fragments_df, "depth", "sum", F.col("deepens"))
    )
    is_document_start = (F.col("depth") - F.col("deepens") == 1) & F.col(
        "text"
    ).startswith("{")
    return (
        _with_running_aggregate_per_file(
            depth_df, "piece_start", "max", F.when(is_document_start, F.col("place"))
        )
        .groupBy("file_name", "piece_start")
        .agg(
            _concat_ordered("place", "text", "").alias("text"),
            F.min("place").alias("place"),
        )
    )


def extract_json_leaves(document: Column) -> Column:
    """Flatten a JSON document into an array of structs, one per leaf value at any depth.

    ``field_path`` is the leaf's JSON Pointer. ``text_value`` holds strings and booleans, and
    ``number_value`` holds numbers. If an object has duplicate keys, the last value is used.
    """
    json_types = {
        str: "string",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    fields = {"field_path": "string", "value_type": "string", "text_value": "string"}
    fields["number_value"] = "double"

    def encode_utf8(text: str) -> bytes:
        return text.encode(errors="replace")

    def iter_leaves(text: str) -> Iterator[tuple]:
        stack = [("", json.loads(text, parse_int=float))]
        while stack:
            path, value = stack.pop()
            value_type = json_types.get(type(value), "null")
            if value_type in ("array", "object") and value:
                for key, child in (
                    value.items() if value_type == "object" else enumerate(value)
                ):
                    segment = str(key).replace("~", "~0").replace("/", "~1")
                    stack.append((f"{path}/{segment}", child))
            else:
                raw_value = json.dumps(value) if value_type == "boolean" else value
                text_value = (
                    encode_utf8(raw_value)
                    if value_type in ("string", "boolean")
                    else None
                )
                yield encode_utf8(path), value_type, text_value, (
                    value if value_type == "number" else None
                )

    def flatten_batch(json_strings: pa.Array) -> pa.Array:
        leaves = [text and list(iter_leaves(text)) for text in json_strings.to_pylist()]
        return pa.array(leaves, pa.list_(pa.struct(fields.items())))

    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    return F.arrow_udf(flatten_batch, f"array<struct<{fields_ddl}>>")(document)


def _parse_whole_files(lines_df: DataFrame, struct_type: str) -> DataFrame:
    files_df = lines_df.groupBy("file_name").agg(
        _concat_ordered("line_no", "line_text", "\n").alias("text")
    )
    bodies_or_placeholder = F.coalesce("bodies", F.array(F.lit(None)))
    doc_no = F.when(F.col("body").isNotNull(), F.col("index") + 1)
    return (
        _with_documents(files_df, F.col("text"), struct_type)
        .select(
            "file_name",
            "texts",
            F.posexplode(bodies_or_placeholder).alias("index", "body"),
        )
        .select("file_name", doc_no.alias("doc_no"), "body", _document_text(doc_no - 1))
    )


def _parse_in_chunks(lines_df: DataFrame, struct_type: str) -> DataFrame:
    """Parse each chunk as a standalone JSON array. A file is valid if all its chunks are.

    Every chunk except the first needs an opening bracket. Every chunk except the last ends where a
    document is expected, so it is closed with an empty placeholder object that is dropped later.
    """
    text = F.col("text")
    chunks_df = split_at_document_boundaries(lines_df).withColumn(
        "closes", F.rtrim(text, F.lit(" \t\n")).endswith("]")
    )
    array_json = F.concat(
        F.when(F.col("piece_start").isNull(), "").otherwise("["),
        text,
        F.when(F.col("closes"), "").otherwise("{}]"),
    )
    doc_count = F.array_size("bodies") - F.when(F.col("closes"), 0).otherwise(1)
    chunks_df = materialize(
        _with_documents(chunks_df, array_json, struct_type).select(
            "file_name", "place", "closes", "bodies", "texts", doc_count.alias("count")
        )
    )

    only_last_chunk_closes = F.min(F.when(F.col("closes"), F.col("place"))).eqNullSafe(
        F.max("place")
    )
    malformed_files_df = (
        chunks_df.groupBy("file_name")
        .agg(
            (F.bool_and(F.col("bodies").isNotNull()) & only_last_chunk_closes).alias(
                "sound"
            )
        )
        .filter(~F.col("sound"))
        .select("file_name")
    )
    valid_chunks_df = lookup_join(
        chunks_df, malformed_files_df, ["file_name"], "left_anti"
    )
    doc_no = (F.col("so_far") - F.col("count") + F.col("index") + 1).cast("int")
    return (
        _with_running_aggregate_per_file(
            valid_chunks_df, "so_far", "sum", F.col("count")
        )
        .select(
            "*",
            F.posexplode(F.slice("bodies", 1, F.col("count"))).alias("index", "body"),
        )
        .select(
            "file_name", doc_no.alias("doc_no"), "body", _document_text(F.col("index"))
        )
        .unionByName(malformed_files_df, allowMissingColumns=True)
    )


def _with_running_aggregate_per_file(
    df: DataFrame, output_col: str, agg_name: str, value: Column
) -> DataFrame:
    return with_running_aggregate(
        df,
        output_col,
        agg_name,
        value,
        ["place"],
        ["file_name"],
        block_id("place.line_no"),
    )


def _concat_ordered(order_col: str, text_col: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], separator
    )


def _document_text(index: Column) -> Column:
    return F.get("texts", index).alias("document")


def _with_documents(df: DataFrame, array_json: Column, struct_type: str) -> DataFrame:
    """Add JSON ``texts`` and parsed ``bodies``. ``bodies`` is null unless all documents parse."""
    bodies = F.col("bodies")
    return (
        df.withColumn("bodies", try_parse_json(array_json, struct_type, in_array=True))
        .withColumn(
            "bodies", F.explode_outer(extract_json_values(bodies, in_array=True))
        )
        .withColumn("bodies", F.when(F.forall(bodies, F.isnotnull), bodies))
        .withColumn("texts", F.from_json(array_json, "array<string>"))
    )

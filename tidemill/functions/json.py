"""Strict JSON parsing that distinguishes malformed input from schema mismatches.

``from_json`` ignores trailing text, accepts single quotes and returns partial results for truncated
messages, while its corrupt-record column also flags well-formed messages with a type mismatch in
one field. Here malformed JSON returns null, and a type mismatch nulls only the affected field.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Random suffixes prevent the input from spoofing the envelope's field names.
_BODY, _END = (f"{name}_{secrets.token_hex(8)}" for name in ("body", "end"))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}


def try_parse_json(text: Column, struct_type: str, *, in_array: bool = False) -> Column:
    """Parse the text as a JSON object, or as an array of objects if ``in_array``.

    Select the result as a named column before passing it to :func:`extract_json_values`.

    The text is wrapped in an envelope as the first of two array elements. The second is an end
    marker, which is parsed at that index only if the text is exactly one complete JSON value.
    """
    element_type = f"{struct_type.rstrip().removesuffix('>')}, {_END}: boolean>"
    marker = f'{{"{_END}":true}}'
    if in_array:
        element_type = f"array<{element_type}>"
        marker = f"[{marker}]"
    envelope = F.concat(
        F.lit(f'{{"{_BODY}":['), text, F.lit(f',{marker}],"complete":true}}')
    )
    schema = f"{_BODY} array<{element_type}>, complete boolean, suspect string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def extract_json_values(parsed: Column, *, in_array: bool = False) -> Column:
    """Return the value parsed by :func:`try_parse_json` as a one-element array, or null.

    The result is meant to be exploded: filters cannot be pushed below a generator, so they never
    cause the text to be reparsed. Only records flagged as corrupt are parsed a second time, to
    validate their syntax.
    """
    syntax_check = F.from_json(
        parsed["suspect"], "complete boolean", _STRICT_JSON_OPTIONS
    )
    well_formed = parsed["complete"] & (
        parsed["suspect"].isNull() | syntax_check["complete"]
    )
    value = F.get(parsed[_BODY], 0)
    marker = F.get(parsed[_BODY], 1)
    has_end_marker = (F.get(marker, 0) if in_array else marker)[_END]
    payload = (
        F.transform(value, _drop_end_marker) if in_array else _drop_end_marker(value)
    )
    return F.when(has_end_marker & value.isNotNull() & well_formed, F.array(payload))


def _drop_end_marker(document: Column) -> Column:
    return document.dropFields(_END)

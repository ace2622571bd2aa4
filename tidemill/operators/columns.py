"""Normalize column names, cast types and apply defaults to raw input data."""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.numbers import parse_decimal, parse_whole
from tidemill.functions.text import HEADER_REWRITES, is_full_match, parse_boolean
from tidemill.functions.times import parse_date, parse_iso_time

# Placeholder strings that represent missing values in exported data.
NULL_TOKENS = ("", "null", "na", "none")

_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "int": partial(parse_whole, data_type="int"),
    "bigint": parse_whole,
    "double": parse_decimal,
    "boolean": parse_boolean,
    "date": parse_date,
    "timestamp": parse_iso_time,
    "string": lambda text: text,
}


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and other punctuation."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_column_names(df: DataFrame, strip_punctuation: bool = False) -> DataFrame:
    """Normalize names like ``Price Per Unit`` to ``price_per_unit``, raising on collisions.

    With ``strip_punctuation``, also remove dots, replace brackets with underscores, collapse
    repeated underscores and strip leading and trailing ones.
    """
    rewrites = HEADER_REWRITES if strip_punctuation else ((" ", "_"),)
    names = [name.lower() for name in df.columns]
    for pattern, replacement in rewrites:
        names = [re.sub(pattern, replacement, name) for name in names]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"column names collide after renaming: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Strictly parse string columns using a name-to-type mapping. Invalid values become null."""
    unsupported_types = sorted(set(column_types.values()) - set(_PARSERS))
    if unsupported_types:
        raise ValueError(f"cannot parse text as {', '.join(unsupported_types)}")
    return df.withColumns(
        {
            name: _PARSERS[data_type](column(name))
            for name, data_type in column_types.items()
        }
    )


def nullify_tokens(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace values matching ``tokens`` with null, ignoring case and surrounding spaces."""
    pattern = f"(?iu){'|'.join(map(re.escape, tokens))}"
    max_token_length = max(map(len, tokens))

    def nullify_if_token(text: Column) -> Column:
        # Check the length first: it is far cheaper than the regex and rules out nearly all values.
        trimmed = F.trim(text)
        return F.when(
            (F.length(trimmed) > max_token_length) | ~is_full_match(trimmed, pattern),
            text,
        )

    return df.withColumns({name: nullify_if_token(column(name)) for name in columns})


def add_insert_defaults(
    df: DataFrame, defaults: Mapping[str, Column], id_column: str | None = None
) -> DataFrame:
    """Add missing columns from ``defaults`` and prepend a random UUID if ``id_column`` is set.

    As in a SQL INSERT, nulls in existing columns are not replaced by defaults.
    """
    missing_columns = [
        value.alias(name) for name, value in defaults.items() if name not in df.columns
    ]
    id_columns = [F.uuid().alias(id_column)] if id_column else []
    return df.select(*id_columns, "*", *missing_columns)

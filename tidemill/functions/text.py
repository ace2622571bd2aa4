"""Unicode-aware text expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# (pattern, replacement) pairs, applied in order, that normalize a header into a column name.
HEADER_REWRITES = ((r"\.", ""), (r"[ ()_]+", "_"), (r"^_|_(?![\s\S])", ""))


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return text.isNull() | (strip_space(text) == "")


def tokens(text: Column) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def split_literal(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty strings."""
    return F.split(text, re.escape(separator))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches. Unlike ``$``, do not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Return whether the text consists of one or more Unicode decimal digits."""
    return is_full_match(text, r"\p{Nd}+")


def is_letters(text: Column) -> Column:
    """Return whether the text consists of one or more Unicode letters."""
    return is_full_match(text, r"\p{L}+")


def header_name(header: Column) -> Column:
    """Normalise a header cell: ``Sales (home: thous.)`` gives ``sales_home:_thous``."""
    for pattern, replacement in HEADER_REWRITES:
        header = F.regexp_replace(header, pattern, replacement)
    return F.lower(header)


def parse_boolean(text: Column) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0, ignoring case and surrounding spaces."""
    return F.when(is_full_match(text, "(?i) *(?:true|t|yes|y|1) *"), True).when(
        is_full_match(text, "(?i) *(?:false|f|no|n|0) *"), False
    )

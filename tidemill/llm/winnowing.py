"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint is a subset of a text's word k-gram hashes. Two texts that share ``k + window - 1``
consecutive words are guaranteed to share a hash from that passage, while matches shorter than ``k``
words are ignored. Implemented entirely with column expressions.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.expressions import bind, named_struct
from tidemill.operators.columns import column

GRAM_WORDS = 5
WINDOW = 8

# Thai, Lao, kana and ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint_documents(
    docs: DataFrame,
    *,
    text_column: str = "text",
    k: int = GRAM_WORDS,
    window: int = WINDOW,
) -> DataFrame:
    """Add a ``fingerprint`` column computed by :func:`winnow`. Duplicate rows are kept."""
    return docs.withColumn("fingerprint", winnow(column(text_column), k, window))


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Fingerprint the full text as an array of (``hash``, ``position``), sorted by position.

    Words are runs of letters and digits; case, punctuation and whitespace are ignored. The minimum
    of every ``window`` consecutive hashes is selected, taking the rightmost on ties. ``position``
    is the zero-based word offset of the k-gram.

    Text shorter than a window is treated as one window, and text with fewer than ``k`` words as one
    k-gram. Null text or text without words produces an empty fingerprint.
    """
    if not 0 < k <= 64 or window < 1:
        raise ValueError(
            f"k must be from 1 to 64 and the window positive, not {k} and {window}"
        )
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    kgram_hashes = bind(word_hashes, lambda hashes: _rolling_hashes(hashes, k))
    return bind(kgram_hashes, lambda hashes: _window_minima(hashes, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(
            entry["position"].cast("string"), F.lit(":"), F.hex(entry["hash"])
        ),
    )
    return F.array_join(entries, " ")


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash of every word k-gram (Cohen, 1997).

    The usual rolling update is ``rotate(hash, 1) ^ incoming ^ rotate(outgoing, k)``. In Spark, that
    would copy the array at each step, so all positions accumulate their ``k`` words in parallel.
    """

    def update_hash(acc: Column, incoming: Column) -> Column:
        rotated = F.shiftleft(acc, 1).bitwiseOR(F.shiftrightunsigned(acc, 63))
        return F.coalesce(rotated.bitwiseXOR(incoming), acc)

    shifted = (_drop_first(word_hashes, offset) for offset in range(1, k))
    return _trim_to_full_windows(
        reduce(partial(F.zip_with, f=update_hash), shifted, word_hashes), word_hashes, k
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Find sliding-window minima by doubling, merging the minima of two windows at each step."""

    def rightmost_argmin(left: Column, right: Column) -> Column:
        return F.when(F.get(hashes, right) <= F.get(hashes, left), right).otherwise(
            left
        )

    def merge_windows(offset: int, min_positions: Column) -> Column:
        return F.zip_with(
            min_positions, _drop_first(min_positions, offset), rightmost_argmin
        )

    min_positions = F.sequence(F.lit(0), F.size(hashes) - 1)
    for level in range((window - 1).bit_length()):
        min_positions = bind(
            min_positions, partial(merge_windows, min(2**level, window - 2**level))
        )
    positions = F.array_distinct(_trim_to_full_windows(min_positions, hashes, window))
    return F.transform(
        positions, lambda pos: named_struct(hash=F.get(hashes, pos), position=pos)
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _trim_to_full_windows(results: Column, values: Column, window_size: int) -> Column:
    """Keep the results for full windows over ``values``, or only the first if no window is full."""
    count = F.greatest(
        F.size(values) - window_size + 1, F.least(F.size(values), F.lit(1))
    )
    return F.slice(results, 1, count)

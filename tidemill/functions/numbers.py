"""Strict number parsing, plus sums and rounding that do not depend on partitioning.

Floating-point sums vary slightly with row order, which is enough to move a total across a threshold
or to break a tie. The sums here use decimal arithmetic (0.1 + 0.2 is 0.3), with up to 24 digits on
either side of the decimal point.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.text import is_full_match

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"

# All decimal types in this module leave enough precision headroom that Spark never reduces scale.
_WHOLE_TYPE = "decimal(36,0)"
_FRACTION_TYPE = "decimal(28,24)"
_EXACT_LIMIT = 1e24


def is_finite(number: Column) -> Column:
    """Return whether the number is finite: false for NaN and infinities, null for null."""
    return F.abs(number) < math.inf


def is_above(number: Column, threshold: float) -> Column:
    """Return ``number > threshold``, but false for NaN, which Spark orders above every number."""
    return (number > threshold) & ~F.isnan(number)


def parse_whole(text: Column, data_type: str = "bigint") -> Column:
    """Parse a signed ASCII integer that fits ``data_type``, allowing surrounding spaces."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a plain cast, reject ``1d``, ``0x1p3`` and ``inf``."""
    number = text.try_cast("double")
    return F.when(is_full_match(text, _DECIMAL_PATTERN) & is_finite(number), number)


def to_amount(number: Column, times: Column | None = None) -> Column:
    """Convert a double, optionally multiplied by an int, to an amount that can be summed exactly.

    An amount is a struct with separate ``whole`` and ``fraction`` fields, because no single decimal
    type has enough precision for both. Out-of-range values go to its ``excess`` field, so an
    extreme outlier neither fails the job nor gets dropped from the total.
    """
    is_small = F.abs(number) < 1e13
    truncated = number.try_cast("bigint").try_cast("decimal(13,0)")
    large = number.try_cast("decimal(28,4)")
    whole = F.when(is_small, truncated).otherwise(
        (large - large % 1).try_cast("decimal(24,0)")
    )
    exact_fraction = (number.try_cast("decimal(37,24)") - truncated).cast(
        "decimal(25,24)"
    )
    fraction = F.when(is_small, exact_fraction).otherwise(large % 1)
    in_range = F.abs(number) < _EXACT_LIMIT
    if times is not None:
        whole, fraction = _apply_carry(whole * times, fraction * times, "decimal(10,0)")
        number = number * times
        in_range &= F.abs(number) < _EXACT_LIMIT
    return _build_amount(
        F.when(in_range, whole), F.when(in_range, fraction), F.when(~in_range, number)
    )


def sum_amounts(amount: Column) -> Column:
    """Aggregate function: sum amounts into an amount that can be stored and re-aggregated."""
    fraction_sum = F.sum(amount["fraction"]).cast("decimal(37,24)")
    whole, fraction = _apply_carry(
        F.sum(amount["whole"]), fraction_sum, "decimal(13,0)"
    )
    return _build_amount(whole, fraction, F.sum(amount["excess"]))


def amount_to_double(amount: Column) -> Column:
    """Convert an amount to the nearest double, or null if all of its inputs were null."""
    return _apply_to_total(amount, lambda total: total)


def amount_exceeds(amount: Column, limit: float) -> Column:
    """Return whether an amount exceeds the limit, even by a margin below double precision."""
    limit_amount = to_amount(F.lit(float(limit)))
    diff_parts = (
        amount[field] - limit_amount[field] for field in ("whole", "fraction")
    )
    margin = amount_to_double(_build_amount(*diff_parts, amount["excess"]))
    return is_above(
        margin if abs(limit) < _EXACT_LIMIT else amount_to_double(amount) - limit, 0
    )


def exact_sum(number: Column) -> Column:
    """Aggregate function: return the sum of the non-null values as a double."""
    return amount_to_double(sum_amounts(to_amount(number)))


def exact_mean(number: Column) -> Column:
    """Aggregate function: return the unrounded mean. Equal means yield identical doubles."""
    return amount_mean(sum_amounts(to_amount(number)), F.count(number))


def amount_mean(amount: Column, count: Column) -> Column:
    """Divide an amount by a count and return a double."""
    return _apply_to_total(amount, lambda total: F.try_divide(total, count))


def exact_add(left: Column, right: Column) -> Column:
    """Return ``left + right`` as a double, using decimal addition to avoid floating-point error."""
    dtypes = (f"decimal(37,{scale})" for scale in (32, 24, 12))
    sums = (
        (left.try_cast(dtype) + right.try_cast(dtype)).cast("double")
        for dtype in dtypes
    )
    use_decimal = F.greatest(F.abs(left), F.abs(right)) >= 1e-15
    return F.coalesce(F.when(use_decimal, F.coalesce(*sums)), left + right)


def rounded_quotient(
    numerator: Column, denominator: Column, scale: int, *, half_even: bool = False
) -> Column:
    """Divide and round to ``scale`` decimal places (at most four); null for a zero denominator.

    Ties round away from zero unless ``half_even`` is set. They are detected with integer division,
    because a floating-point quotient can land on either side of an exact tie.
    """
    estimate = F.try_divide(numerator.cast("double"), denominator.cast("double"))

    def compute_unscaled(dtype: str) -> Column:
        dividend = F.abs(numerator.try_cast(dtype))
        divisor = F.abs(denominator.try_cast(dtype))
        shifted = dividend * (2 * 10**scale) + divisor
        step = divisor * 2
        quotient = F.call_function("div", shifted, step)
        if half_even:
            quotient = quotient - (shifted % (step * 2) == step).cast("int")
        return F.when(divisor > 0, quotient)

    signed_unscaled = F.signum(estimate).cast("bigint") * F.coalesce(
        compute_unscaled("decimal(31,24)"), compute_unscaled("decimal(31,12)")
    )
    exact = F.when(F.abs(estimate) < 10 ** (15 - scale), signed_unscaled / 10**scale)
    return F.coalesce(exact, F.round(estimate, scale))


def rounded_mean(number: Column, scale: int, *, half_even: bool = False) -> Column:
    """Aggregate function: average the non-null values, rounding with :func:`rounded_quotient`."""
    return rounded_amount_mean(
        sum_amounts(to_amount(number)), F.count(number), scale, half_even
    )


def rounded_amount_mean(
    amount: Column, count: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide an amount by a count, rounding with :func:`rounded_quotient`."""
    return _apply_to_total(
        amount, lambda total: rounded_quotient(total, count, scale, half_even=half_even)
    )


def _build_amount(whole: Column, fraction: Column, excess: Column) -> Column:
    return F.struct(
        whole.cast(_WHOLE_TYPE).alias("whole"),
        fraction.cast(_FRACTION_TYPE).alias("fraction"),
        excess.cast("double").alias("excess"),
    )


def _apply_carry(
    whole: Column, fraction: Column, carry_type: str
) -> tuple[Column, Column]:
    carry = fraction.cast("bigint").cast(carry_type)
    return whole + carry, fraction - carry


def _apply_to_total(amount: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an amount's total, as the highest-scale decimal that fits or a double."""

    def evaluate(parts: Column) -> Column:
        whole = parts["whole"]
        fraction = parts["fraction"]
        excess = parts["excess"]
        high_scale = whole.try_cast("decimal(13,0)") + fraction
        low_scale = whole.try_cast("decimal(25,0)") + fraction.cast("decimal(14,12)")
        estimate = F.coalesce(
            whole.cast("double") + excess, excess, whole.cast("double")
        )
        exact = F.coalesce(
            func(high_scale).cast("double"), func(low_scale).cast("double")
        )
        return F.coalesce(F.when(excess.isNull(), exact), func(estimate))

    # Bind the amount once: it is referenced many times and may itself be a large expression.
    return F.transform(F.array(amount), evaluate)[0]

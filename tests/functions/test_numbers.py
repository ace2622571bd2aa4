import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from math import floor, inf, isnan, nan

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate, ordered_rows
from tidemill.functions import numbers
from tidemill.sources.formats import from_rows

MONEY = st.decimals(-(10**9), 10**9, places=3)


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    expected = {" +1.5 ": 1.5, "-.5": -0.5, "5.": 5.0, "2E-3": 0.002}
    expected |= dict.fromkeys(
        [None, "", ".", "1,5", "1d", "0x1p3", "NaN", "inf", "1e999", "1\n"]
    )
    assert evaluate(spark, numbers.parse_decimal, expected) == expected


def test_parse_whole_accepts_only_integers_in_bigint_range(spark):
    expected = {" -7 ": -7, "+007": 7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([str(2**63), "1.0", "1e3", "\t1", "١"])
    assert evaluate(spark, numbers.parse_whole, expected) == expected


def test_is_above_returns_false_for_nan(spark):
    actual = evaluate(
        spark, lambda x: numbers.is_above(x, 1), [1.0, 1.5, inf, nan], "double"
    )
    assert list(actual.values()) == [False, True, True, False]


@given(st.lists(MONEY, min_size=50))
@example([Decimal("0.1"), Decimal("0.2")])
def test_exact_sum_matches_decimal_arithmetic(spark, values):
    df = from_rows(spark, [[float(value)] for value in values], "x double").repartition(
        3
    )
    assert df.agg(numbers.exact_sum(F.col("x"))).first()[0] == float(sum(values))


def test_exact_sum_handles_decimal_overflow_nan_and_null(spark):
    values = [
        ["huge", 1e300],
        ["huge", 1.0],
        ["nan", nan],
        ["nan", 1.0],
        ["null", None],
    ]
    df = from_rows(spark, values, "key string, x double")
    sums = dict(df.groupBy("key").agg(numbers.exact_sum(F.col("x"))).collect())
    assert sums["huge"] == 1e300 and isnan(sums["nan"]) and sums["null"] is None


def test_exact_mean_returns_identical_doubles_for_equal_means(spark):
    df = from_rows(spark, [["one", 0.1], *[["three", 0.1]] * 3], "key string, x double")
    means_df = df.groupBy("key").agg(numbers.exact_mean(F.col("x")))
    assert dict(means_df.collect()) == {"one": 0.1, "three": 0.1}


@given(
    st.lists(
        st.tuples(MONEY, st.sampled_from([-8, 2, 3, 40, Decimal("0.2")])), min_size=100
    )
)
@example(
    [(Decimal("1.005"), 1), (Decimal("-2.675"), 1), (Decimal("0.003"), Decimal("0.2"))]
)
def test_rounded_quotient_matches_rational_arithmetic(spark, pairs):
    df = from_rows(
        spark, [[float(a), float(b)] for a, b in pairs], "a double, b double"
    )
    result_df = df.select(
        numbers.rounded_quotient(df.a, df.b, 2).alias("away"),
        numbers.rounded_quotient(df.a, df.b, 2, half_even=True).alias("even"),
    )
    cents = [Fraction(a) / Fraction(b) * 100 for a, b in pairs]
    assert ordered_rows(result_df) == [
        (floor(abs(c) + Fraction(1, 2)) * (1 if c > 0 else -1) / 100, round(c) / 100)
        for c in cents
    ]


def test_rounded_quotient_handles_zero_divisor_and_extreme_values(spark):
    df = from_rows(
        spark, [[1.0, 0.0], [1e300, 2.0], [1.0, 2.0**-70]], "a double, b double"
    )
    result_df = df.select(numbers.rounded_quotient(df.a, df.b, 0).alias("quotient"))
    assert ordered_rows(result_df) == [(None,), (5e299,), (2.0**70,)]


def to_decimal_fraction(number):
    return Fraction(Decimal(repr(number)))


def random_floats(count):
    rng = random.Random(count)
    return [rng.uniform(-9, 9) * 10 ** rng.randint(-4, 14) for _ in range(count)]


def test_sums_and_products_preserve_17_significant_digits(spark):
    line_items = [
        (n // 3, price, n % 2_001 - 1_000) for n, price in enumerate(random_floats(900))
    ]
    line_items += [
        (-1, price, 1)
        for price in (1e15, 0.001, 123456789012345.67, -1e15, 2.5e22, -2.5e22)
    ]
    df = from_rows(
        spark, line_items, "key int, price double, quantity int"
    ).repartition(3)
    total = numbers.sum_amounts(numbers.to_amount(df.price, times=df.quantity))
    expected = Counter()
    for key, price, quantity in line_items:
        expected[key] += to_decimal_fraction(price) * quantity
    actual = (
        df.groupBy("key")
        .agg(total.alias("total"), numbers.amount_to_double(total))
        .collect()
    )
    assert {
        key: Fraction(t.whole) + Fraction(t.fraction) for key, t, _ in actual
    } == expected
    assert all(value == float(expected[key]) for key, _, value in actual)


def test_exact_add_preserves_small_and_high_precision_values(spark):
    pairs = [
        (4e-13, -1e-13),
        (0.1, 0.2),
        (1e300, 1.0),
        (1e-30, 0.0),
        *pairwise(random_floats(300)),
    ]
    df = from_rows(spark, pairs, "a double, b double")
    actual = ordered_rows(df.select(numbers.exact_add(df.a, df.b).alias("sum")))
    assert actual == [
        (float(to_decimal_fraction(a) + to_decimal_fraction(b)),) for a, b in pairs
    ]


def test_threshold_check_and_rounding_use_full_precision(spark):
    def aggregate(*values):
        df = from_rows(spark, [[value] for value in values], "x double")
        exceeds_threshold = numbers.amount_exceeds(
            numbers.sum_amounts(numbers.to_amount(df.x)), 2.01
        )
        return tuple(df.agg(exceeds_threshold, numbers.rounded_mean(df.x, 2)).first())

    assert aggregate(2.01, 0.0) == (False, 1.01)
    assert aggregate(2.01, 1e-20) == (True, 1.01)
    assert aggregate(2.01, -1e-20) == (False, 1.0)
    assert (
        aggregate(1e300) == (True, 1e300)
        and not aggregate(nan)[0]
        and not aggregate(None)[0]
    )

from pyspark.sql import functions as F

from tests.support import evaluate
from tidemill.functions import text


def test_whitespace_constant_matches_unicode_property(spark):
    all_chars = "".join(map(chr, range(1, 0xD800)))
    actual = evaluate(
        spark, lambda t: F.regexp_replace(t, r"\P{IsWhite_Space}", ""), [all_chars]
    )
    assert actual[all_chars] == text.WHITE_SPACE


def test_strip_space_and_tokens_handle_unicode_whitespace(spark):
    line = " \t a b​ \n"
    assert evaluate(spark, text.strip_space, [line]) == {line: "a b​"}
    assert evaluate(spark, text.tokens, [line, " "]) == {line: ["a", "b​"], " ": []}


def test_character_classes_support_non_latin_scripts(spark):
    digit_cases = {"0١": True, "": False, "²": False, "1\n": False}
    letter_cases = {"aЯ": True, "": False, "a-b": False}
    assert evaluate(spark, text.is_digits, digit_cases) == digit_cases
    assert evaluate(spark, text.is_letters, letter_cases) == letter_cases


def test_split_literal_does_not_treat_separator_as_regex(spark):
    assert evaluate(spark, lambda t: text.split_literal(t, "|"), ["a||"]) == {
        "a||": ["a", "", ""]
    }


def test_parse_boolean(spark):
    expected = {
        " YES ": True,
        "t": True,
        "0": False,
        "No": False,
        "": None,
        "\ttrue": None,
    }
    assert evaluate(spark, text.parse_boolean, expected) == expected

"""Jobs that profile UTF-8 files with one word per line."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemill.sources.lines import read_lines
from tidemill.sources.tables import write_table, write_tables
from tidemill.workloads.words.profiles import (
    clean_words,
    build_dictionary_profile,
    find_palindromes,
    build_password_profile,
)


def profile_passwords(spark: SparkSession, input_path: str, output_dir: str) -> None:
    """Profile a password list by length, character class, prefix and suffix.

    Writes the ``report`` table.
    """
    passwords = clean_words(read_lines(spark, input_path))
    write_table(build_password_profile(passwords), f"{output_dir}/report")


def profile_dictionary(
    spark: SparkSession, input_path: str, output_dir: str, letter: str = "ё"
) -> None:
    """Profile a dictionary by size, word length and use of a letter, and find its palindromes.

    Writes the ``report`` and ``palindromes`` tables. Input lines are not trimmed.
    """
    words = read_lines(spark, input_path).select(
        "file_name", F.col("line_text").alias("word")
    )
    write_tables(
        output_dir,
        {
            "report": build_dictionary_profile(words, letter),
            "palindromes": find_palindromes(words),
        },
    )

from tests.support import rows, write_text_files
from tidemill.workloads.words import jobs


def test_dictionary_job_writes_report_and_palindromes(spark, table, tmp_path):
    folder = write_text_files(
        tmp_path / "in", {"a.txt": ["шалаш", "Шалаш", "ёж", "уж"]}
    )
    jobs.profile_dictionary(spark, folder, str(tmp_path), letter="ж")
    assert rows(table("palindromes").read()) == [("a.txt", "шалаш")]
    report = rows(table("report").read())
    assert {("modal_length", 1, "5", 2), ("with_letter", 1, "all", 2)} <= set(report)


def test_passwords_are_trimmed_and_mean_length_rounds_half_to_even(
    spark, table, tmp_path
):
    # These passwords are synthetic test data.
    folder = write_text_files(tmp_path / "in", {"a.txt": ["\xa012\t", " ", "abc"]})
    jobs.profile_passwords(spark, folder, str(tmp_path))
    summary = table("report").read().filter("report = 'summary'")
    assert dict(rows(summary, "label", "amount")) == {
        "entries": 2,
        "min_length": 2,
        "max_length": 3,
        "mean_length": 2,
        "digits_only": 1,
        "letters_only": 1,
    }

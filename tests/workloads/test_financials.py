from tests.support import rows, write_text_files
from tidemill.workloads.financials import jobs


def test_years_are_ranked_and_banded_per_company(spark, table, tmp_path):
    def make_csv_line(year, profit):
        return f"{year},1,0.005,,,,{profit}"

    files = {
        "a.csv": [
            "Year",
            make_csv_line(2005, 0.5),
            make_csv_line(2000, 0.1),
            make_csv_line(2001, 0.3),
            make_csv_line(2005, ""),
            "*",
        ],
        "b.csv": ["YEAR", make_csv_line(2001, -7)],
    }
    jobs.report_financials(
        spark, write_text_files(tmp_path / "in", files), str(tmp_path)
    )
    assert rows(
        table("growth").read(), "file_name", "line_no", "profit_change", "growth_rank"
    ) == [
        ("a.csv", 2, 0.2, 1),
        ("a.csv", 3, None, 3),
        ("a.csv", 4, 0.2, 1),
        ("a.csv", 5, None, 3),
        ("b.csv", 2, None, 1),
    ]
    assert rows(table("bands").read()) == [
        ("a.csv", "low", 3, 1.01),
        ("a.csv", None, 1, 1.01),
        ("b.csv", "loss", 1, 1.01),
    ]

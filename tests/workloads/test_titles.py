import math
import statistics

import pytest

from tests.awkward_tables import write_awkward_tables
from tests.support import rows, write_text_files
from tidemill.sources.datasets import load
from tidemill.workloads.titles import catalog, jobs
from tidemill.workloads.titles.queries import titles_summary_stats


@pytest.mark.parametrize("awkward", [False, True], ids=["typical", "awkward"])
def test_summary_statistics_match_python_reference(spark, data_root, tmp_path, awkward):
    data_dir = (
        write_awkward_tables(spark, tmp_path, ["titles"])
        if awkward
        else data_root / "sf0.1"
    )
    raw = load(spark, str(data_dir), "titles")
    stages = {"raw": raw, "clean": catalog.clean_titles(raw)}
    summaries = rows(titles_summary_stats(spark, str(data_dir)))
    assert len(summaries) == 6
    for stage, column, count, mean, stddev, minimum, *quartiles, maximum in summaries:
        values = [
            v
            for (v,) in rows(stages[stage], column)
            if v is not None and not math.isnan(v)
        ]
        values.sort()
        assert (count, minimum, maximum) == (len(values), values[0], values[-1])
        assert mean == pytest.approx(statistics.fmean(values))
        assert stddev == pytest.approx(statistics.stdev(values))
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = (rank for rank, value in enumerate(values, 1) if value == quartile)
            assert any(
                abs(rank - probability * count) <= count / 10_000 + 1 for rank in ranks
            )


def test_job_writes_all_output_tables_from_csv(spark, table, tmp_path):
    lines = [
        "title,type,genres,year,id,rating,votes,countries",
        'Dawn,movie,"Drama, Spy",2020,c1,8.0,400,"DE, FR"',
        "Dawn,movie,Drama,2020,c1,9.0,10,DE",
        "Dusk,tv,Drama,2020,c2,7.01,20000,",
        "Noon,tv,Drama,2015,c3,6.0,,",
        "Unrated,tv,Drama,2021,c4,,5,",
    ]
    jobs.report_titles(
        spark, write_text_files(tmp_path / "csv", {"titles.csv": lines}), str(tmp_path)
    )
    expected = {
        "by_year_and_type": [(2015, None, 1), (2020, 1, 1)],
        "by_genre_and_type": [(1, "Drama", 1, 2), (2, "Spy", 1, None)],
        "genre_ratings": [(1, "Spy", 8.0, 400), (2, "Drama", 7.0, 20_400)],
        "yearly_output": [(2015, 1, 6.0), (2020, 2, 7.51)],
        "yearly_growth": [(1, 2020, 2, 1, 1), (2, 2015, 1, None, None)],
        "hidden_gems": [(1, "Dawn", "movie", 2020, "c1", 8.0, 400)],
    }
    assert {name: rows(table(name).read()) for name in expected} == expected
    assert table("summary_stats").read().count() == 6
    filled = catalog.count_titles_by_genre_and_type(table("clean").read(), fill=0)
    assert rows(filled)[1] == (2, "Spy", 1, 0)

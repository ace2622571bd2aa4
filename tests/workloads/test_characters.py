from tests.support import rows
from tidemill.sources.formats import from_rows, write_parquet
from tidemill.workloads.characters import jobs
from tidemill.workloads.characters.catalogs import ENTRY_SCHEMAS

CATALOGS = {
    "characters": [("A", "Elf", None, 5, 2, 80), ("A", "Elf", None, 5, 2, 60)],
    "species": [
        ("Elf", "Fey", None, 1.1),
        ("Elf", "Fey", None, 1.1),
        ("Imp", "Fey", None, 0.2),
    ],
    "organizations": [("Guild", "A", "A, B"), ("Club", "C", None)],
}


def test_job_builds_reports_from_plain_parquet_catalogs(spark, table, tmp_path):
    paths = [str(tmp_path / "in" / name) for name in CATALOGS]
    for (name, entries), path in zip(CATALOGS.items(), paths, strict=True):
        write_parquet(from_rows(spark, entries, ENTRY_SCHEMAS[name]), path)
    jobs.report_characters(spark, *paths, str(tmp_path), ["Guild"])
    assert rows(table("classifications").read()) == [("Fey", 2, 1, 0.7)]
    assert rows(table("top_species").read()) == [(1, "Elf", 1)]
    assert rows(table("members").read(), "member_name") == [("A",), ("A",), ("B",)]
    assert ("lowest_bmi", 1, "A", 15.0) in rows(table("extremes").read())

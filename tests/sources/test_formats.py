from datetime import timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import NOW, rows
from tidemill.sources import formats

CELLS = st.none() | st.text(alphabet=' ,"\\\r\n\t#aя', max_size=5)


@given(st.lists(CELLS, min_size=200))
@example(EDGE_CASE_TEXTS)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, cells):
    data = [
        (cell, NOW + timedelta(microseconds=n), cell) for n, cell in enumerate(cells)
    ]
    df = formats.from_rows(spark, data, "first string, time timestamp, last string")
    path = str(tmp_path_factory.mktemp("csv") / "out")
    formats.write_csv(df, path)
    assert rows(formats.read_csv(spark, path, df.schema)) == rows(df)


def test_read_csv_returns_strings_unless_schema_is_inferred(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a;b\r\n1;2.5\r\n;3\r\n")
    assert rows(formats.read_csv(spark, str(tmp_path), sep=";")) == [
        ("1", "2.5"),
        (None, "3"),
    ]
    inferred_df = formats.read_csv(spark, str(tmp_path), sep=";", infer=True)
    assert rows(inferred_df) == [(1, 2.5), (None, 3)]


def test_headers_ending_in_column_index_are_not_treated_as_duplicates(spark, tmp_path):
    (tmp_path / "in.csv").write_text("c0,c1,\n1,2,3\n")
    df = formats.read_csv(spark, str(tmp_path))
    assert df.columns[:2] == ["c0", "c1"] and rows(df, "c1") == [("2",)]


@pytest.mark.parametrize("name", ["avro", "json", "parquet"])
def test_self_describing_formats_round_trip_and_reject_overwrite(spark, tmp_path, name):
    df = formats.from_rows(
        spark, [[1, "я", [1]], [2, None, []]], "a long, b string, c array<long>"
    )
    write = getattr(formats, f"write_{name}")
    read = getattr(formats, f"read_{name}")
    write(df, str(tmp_path / "out"))
    assert rows(read(spark, str(tmp_path / "out"))) == rows(df)
    with pytest.raises(AnalysisException, match="already exists"):
        write(df, str(tmp_path / "out"))


def test_read_json_merges_schemas_of_array_elements(spark, tmp_path):
    (tmp_path / "in.json").write_text('[\n {"a": 1},\n {"b": {"c": true}}\n]')
    df = formats.read_json(spark, str(tmp_path), multi_line=True)
    assert rows(df, "a", "b.c") == [(1, None), (None, True)]

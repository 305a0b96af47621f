"""CSV trees whose files have different headers."""

from __future__ import annotations

import pytest

from starload.sources import csv_headers


@pytest.fixture()
def files(tmp_path):
    """Made-up files; a quoted value holds a line break."""
    for name, text in {"yr=2013/a.csv": 'A,b\n1,"x\ny"\n', "yr=2014/a.csv": 'b,a,"C, d"\n,2,\n"",3,z\n',
                       "yr=2014/b.csv": 'b,a,"C, d"\n', "yr=2015/a.csv": "b\n9\n"}.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    return str(tmp_path)


def test_values_stand_under_their_own_column(spark, files):
    rows = csv_headers.read_csv_by_name(spark, files)
    assert sorted(rows.columns) == ["a", "b", "c, d", "yr"]
    assert {(r["yr"], r["a"], r["b"], r["c, d"]) for r in rows.collect()} == {
        (2013, "1", "x\ny", None), (2014, "2", None, None), (2014, "3", "", "z"), (2015, None, "9", None)}


def test_kinds_say_what_is_missing_and_added(spark, files):
    kinds = {tuple(r["columns"]): r for r in csv_headers.header_kinds(spark, files).collect()}
    assert len(kinds["b", "a", "c, d"]["files"]) == 2
    assert kinds["a", "b"]["missing"] == ["c, d"] and kinds["a", "b"]["added"] == ["a"]
    assert kinds["b",]["missing"] == ["a", "c, d"] and kinds["b",]["added"] == []


def test_repeated_column_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,A\n1,2\n")
    with pytest.raises(ValueError, match="twice"):
        csv_headers.read_csv_by_name(spark, str(tmp_path))

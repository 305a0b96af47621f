"""Type discovery over a partitioned header-CSV folder."""

from __future__ import annotations

from starload.plans.discovery import discover_csv_table
from starload.session import run_database


def test_types_follow_the_narrowest_parse(spark, tmp_path):
    # Made-up CSV files in two year folders; empty fields are ignored.
    rows = {
        "yr=2015": ['a,b,c,d,e', '1,3000000000,-6.00,x,""', '+2,,1.5,,""'],
        "yr=2016": ['a,b,c,d,e', '-3,4,7,NA,""', ',5,,"1,5",""'],
    }
    for folder, lines in rows.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.csv").write_text("\n".join(lines) + "\n")
    db = run_database(spark, "found")
    got = [(r.column_name, r.data_type, r.is_partition)
           for r in discover_csv_table(spark, str(tmp_path), f"`{db}`.`t`").collect()]
    assert got == [("a", "int", False), ("b", "bigint", False), ("c", "double", False),
                   ("d", "string", False), ("e", "string", False), ("yr", "int", True)]
    table = spark.table(f"`{db}`.`t`")
    assert table.count() == 4
    assert sorted(r.a for r in table.collect() if r.a is not None) == [-3, 1, 2]

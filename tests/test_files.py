"""Partitioned writes need no more memory for more rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from starload.sources.files import write_csv, write_parquet


@pytest.mark.parametrize("write,method", [(write_parquet, "parquet"), (write_csv, "csv")])
def test_rows_are_not_sorted_by_folder(spark, tmp_path, monkeypatch, write, method):
    table = f"folders_{method}"
    spark.sql(f"CREATE TABLE {table} (v long, part int) USING {method} PARTITIONED BY (part) LOCATION '{tmp_path}'")
    insert, plans = f"EXPLAIN INSERT INTO {table} SELECT id, 1 + id % 3 FROM range(9)", []
    monkeypatch.setattr(DataFrameWriter, method, lambda *_: plans.append(spark.sql(insert).first()[0]))
    write(spark.table(table), str(tmp_path / "out"), partition_by=["part"])
    assert "Insert" in plans[0] and "Sort" not in plans[0]
    assert "Sort" in spark.sql(insert).first()[0]
    spark.sql(f"DROP TABLE {table}")

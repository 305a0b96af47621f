"""Scheduled loads across sessions, and replacements that fail or find nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from starload.plans import incremental, layout, star
from starload.schemas import SALES_ORDER_FACT, SUPPLIER_DIM
from starload.session import run_database, run_folder
from starload.sources import warehouse
from starload.sources.tables import read_table


def _database():
    """A name that the catalog hasn't seen, as in a session that starts empty."""
    return f"star_{uuid.uuid4().hex[:10]}"


def test_failed_dimension_write_leaves_the_old_table(spark, tiny):
    db = run_database(spark, "star")
    suppliers = star.build_supplier_dim(read_table(spark, tiny, "supplier_master"))
    warehouse.replace_table(suppliers, db, SUPPLIER_DIM)
    before = warehouse.read_declared(spark, db, SUPPLIER_DIM).count()
    broken = suppliers.withColumn("supplier_id", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_table(broken, db, SUPPLIER_DIM)
    assert warehouse.read_declared(spark, db, SUPPLIER_DIM).count() == before > 0
    assert spark.sql(f"SHOW TABLES IN `{db}`").count() == 1
    warehouse.replace_table(suppliers.limit(3), db, SUPPLIER_DIM)
    assert warehouse.read_declared(spark, db, SUPPLIER_DIM).count() == 3


def _fact(spark, tiny, *days):
    fact = star.build_sales_fact(read_table(spark, tiny, "sales_order"),
                                 read_table(spark, tiny, "sales_order_detail"))
    return fact.where(F.col("date_key").isin(list(days)))


def test_lost_report_of_a_write_drops_no_day(spark, sf, monkeypatch):
    db = run_database(spark, "star")
    table = warehouse.ensure_fact_table(spark, db, "by_day")
    rows = _fact(spark, sf, "20160301", "20160302")
    warehouse.replace_days(rows, table, ["20160301", "20160302", "20160303"])
    count = spark.table(table).count()
    assert count == rows.count() > 0
    monkeypatch.setattr(warehouse, "observed_days", lambda _: [])
    warehouse.replace_days(rows, table, ["20160301", "20160302", "20160303"])
    assert spark.table(table).count() == count
    warehouse.replace_days(rows.where("date_key = '20160301'"), table, ["20160301", "20160302"])
    assert {r[0] for r in spark.table(table).select("date_key").distinct().collect()} == {"20160301"}
    # The emptied day stays empty when the folders are discovered again.
    spark.sql(f"MSCK REPAIR TABLE {table}")
    assert spark.table(table).where("date_key = '20160302'").count() == 0


def test_undated_order_that_gets_a_date_moves(spark):
    orders = "order_id long, site_id double, order_date timestamp_ntz, ship_mode string, updated_at timestamp_ntz"
    lines = ("line_id long, line_number int, order_id long, product_id long, quantity int, "
             "unit_price decimal(12,4), discount decimal(10,2), supply_cost decimal(12,4), tax decimal(10,2)")
    now = dt.datetime(2016, 5, 1)
    detail = spark.createDataFrame([(1, 1, 7, 3, 2, None, None, None, None)], lines)
    undated = spark.createDataFrame([(7, 1.0, None, "TWO-DAY", now)], orders)
    dated = spark.createDataFrame([(7, 1.0, now, "TWO-DAY", now + dt.timedelta(days=1))], orders)
    db = run_database(spark, "star")
    table = warehouse.ensure_fact_table(spark, db, "by_day")
    warehouse.replace_days(star.build_sales_fact(undated, detail), table, [None])
    assert [r.date_key for r in spark.table(table).collect()] == [None]
    for _ in range(2):
        incremental.merge_order_changes(spark, table, dated, detail)
        assert [r.date_key for r in spark.table(table).collect()] == ["20160501"]


def test_clustered_fact_has_few_files_and_each_bucket_in_date_order(spark, sf):
    db, buckets = run_database(spark, "clustered"), 12
    fact = star.build_sales_fact(read_table(spark, sf, "sales_order"),
                                 read_table(spark, sf, "sales_order_detail"))
    name = layout.write_bucketed_fact(fact.where("product_id IS NOT NULL"), db, buckets)
    rows = spark.table(name).select("date_key", "_metadata.file_name", "_metadata.row_index") \
        .withColumn("bucket", F.regexp_extract("file_name", r"_(\d+)\.c\d+", 1)).toPandas()
    assert rows.file_name.nunique() <= 8 + buckets
    for _, bucket in rows.sort_values(["file_name", "row_index"]).groupby("bucket"):
        keys = bucket.date_key.fillna("")
        assert keys.is_monotonic_increasing


def test_compacting_an_empty_table_by_day(spark):
    table = warehouse.ensure_fact_table(spark, run_database(spark, "star"), "by_day")
    assert layout.compact_table(spark, table) == {"rows": 0, "files_after": 0}


def test_daily_load_reads_only_lines_of_its_orders(spark, sf):
    orders = read_table(spark, sf, "sales_order").where("order_date >= '2016-03-01' "
                                                          "AND order_date < '2016-03-02'")
    lines = incremental.lines_of_orders(orders, read_table(spark, sf, "sales_order_detail"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_id" in plan and "LessThanOrEqual(order_id" in plan


def test_stopped_range_load_resumes_at_the_first_unfinished_day(spark, tiny, monkeypatch):
    monkeypatch.setattr(incremental, "DAYS_PER_WRITE", 5)
    source = star.source_database(spark, tiny, star.ORDER_TABLES)
    name = run_database(spark, "star")
    store = incremental.checkpoint_store(spark, name, tiny)
    write, written = incremental.replace_days, []

    def stop_at_third(rows, table, keys):
        if len(written) == 2:
            raise SystemError("stopped")
        written.append(keys)
        write(rows, table, keys)

    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "replace_days", stop_at_third)
        with pytest.raises(SystemError):
            incremental.load_day_range(spark, source, name, store, "2016-03-15")
    assert store.next_day(incremental.FACT_TARGET) == dt.datetime(2016, 3, 11)
    report = incremental.load_day_range(spark, source, name, store, "2016-03-15")
    assert report.counts["days"] == 4
    assert_same_rows(warehouse.read_declared(spark, name, SALES_ORDER_FACT),
                     incremental.BACKFILL_FACT_SQL, tiny)


def _run(capsys, *arguments: str) -> str:
    from starload.__main__ import main
    assert main([*arguments, "--database", _database()]) == 0
    return capsys.readouterr().out


def test_command_line_goes_on_from_run_to_run(spark, tiny, capsys):
    """Every run has an empty catalog, as in a session of its own."""
    stored = ("--folder", run_folder(spark, "command-line"))
    source = ("--source", tiny)
    assert "2016-03-01 00:00:00" in _run(capsys, "history", *stored, *source)
    assert "2015-06-14" in _run(capsys, "export-day", *stored)
    second = _run(capsys, "export-day", *stored)
    assert "2015-06-15" in second and "2015-06-14" not in second
    assert "2015-06-17" in _run(capsys, "export-day", *stored, "--end", "2015-06-18")
    assert "rows_written" in _run(capsys, "day", *stored, *source)
    assert "2016-03-04 00:00:00" in _run(capsys, "backfill", *stored, *source, "--end", "2016-03-04")
    # Exports don't run ahead of the fact.
    assert "2016-03-03" in _run(capsys, "export-day", *stored, "--end", "2016-06-01")
    assert "2016-03-04" not in _run(capsys, "export-day", *stored)
    assert "changed" not in _run(capsys, "sync-export", *stored)
    assert "sales_order" in _run(capsys, "export-database", *source, *stored)


def test_two_key_layout_separates_products_and_days(spark, sf):
    rows = layout.write_fact_two_key_layout(spark, sf)
    assert_same_rows(rows.drop("data_file"), star.SALES_FACT_SQL, sf)
    held = rows.selectExpr("data_file", "product_id", "double(date_key) AS day").toPandas()
    files = held.groupby("data_file")
    assert files.size().max() <= 2 * len(held) / files.ngroups
    for key in ("product_id", "day"):
        low, high, sizes = files[key].min(), files[key].max(), held[key].value_counts()
        for value in sizes.index[sizes <= 0.02 * len(held)]:
            assert ((low <= value) & (value <= high)).mean() <= 0.25

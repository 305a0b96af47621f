"""Comparing tables, and what is kept right from their differences."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same_rows
from starload.operators.changes import extract_changes
from starload.plans import daily_totals, exports, incremental, reports, star, surrogate_keys
from starload.session import run_database, run_folder
from starload.sources.warehouse import ensure_fact_table, read_declared, replace_days


def test_extract_changes_and_their_reverse(spark):
    schema = "id long, mode string, place double"
    old = spark.createDataFrame([(1, "A", 1.0), (2, "A", None), (3, "A", 1.0), (3, "A", 1.0), (4, "a", 0.5)], schema)
    new = spark.createDataFrame([(5, "B", 2.0), (4, "A", 0.5), (3, "A", 1.0), (1, "A", 1.0)], schema)
    assert {tuple(r) for r in extract_changes(old, new, "id").collect()} == {
        (2, "deleted", 1, 0, "A", None), (3, "changed", 2, 1, "A", 1.0), (4, "changed", 1, 1, "A", 0.5),
        (5, "inserted", 0, 1, "B", 2.0)}
    swapped = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert {(r["id"], swapped[r["change"]]) for r in extract_changes(new, old, "id").collect()} == \
        {(r["id"], r["change"]) for r in extract_changes(old, new, "id").collect()}


def test_keys_are_dense_and_stay(spark):
    folder = run_folder(spark, "keys")
    ids = lambda low, high: {"site": spark.range(low, high, 1, 7).union(spark.range(low, low + 5)),
                             "city": spark.createDataFrame([(3.0,), (None,)], "id double")}
    surrogate_keys.assign_keys(spark, ids(0, 1000), folder, 1)
    first = {(r["dimension"], r["member_id"]): r["member_key"] for r in surrogate_keys.read_keys(spark, folder).collect()}
    assert sorted(v for (d, _), v in first.items() if d == "site") == list(range(1, 1001))
    for _ in range(2):   # a repeated load finds nothing new
        surrogate_keys.assign_keys(spark, ids(500, 1300), folder, 2)
    second = surrogate_keys.read_keys(spark, folder).where("dimension = 'site'").collect()
    assert sorted(r["member_key"] for r in second) == list(range(1, 1301))
    for r in second:
        assert r["member_key"] == first.get(("site", r["member_id"]), r["member_key"])
        assert (r["first_load"] == 1) == (r["member_id"] < 1000) == (r["member_key"] <= 1000)
    assert surrogate_keys.read_keys(spark, folder).where("dimension = 'city'").count() == 1


@pytest.fixture()
def order_changes(spark):
    """Made-up orders and lines: one order moves a day, one loses its last price, one is new."""
    day = lambda n: dt.datetime(2016, 5, n)
    orders = "order_id long, site_id double, order_date timestamp_ntz, ship_mode string, updated_at timestamp_ntz"
    lines = ("line_id long, line_number int, order_id long, product_id long, quantity int, "
             "unit_price decimal(12,4), discount decimal(10,2), supply_cost decimal(12,4), tax decimal(10,2)")
    detail = spark.createDataFrame([(i, 1, o, 3, q, None, None, None, None) for i, o, q in (
        (1, 1, 2), (2, 1, None), (3, 2, 4), (4, 3, None), (5, 4, 7), (6, 5, 1))], lines)
    before = spark.createDataFrame([(1, 1.0, day(1), "A", day(1)), (2, 1.0, day(2), "A", day(2)),
                                    (3, 1.0, day(2), "A", day(2)), (4, 1.0, day(3), "A", day(3))], orders)
    later = spark.createDataFrame([(2, 1.0, day(4), "A", day(5)), (5, 1.0, None, "A", day(5)),
                                   (4, 1.0, day(3), "B", day(5))], orders)
    table = ensure_fact_table(spark, run_database(spark, "star"), "by_day")
    fact = star.build_sales_fact(before, detail)
    replace_days(fact, table, ["20160501", "20160502", "20160503"])
    return table, later, detail


def test_daily_totals_follow_changes(spark, order_changes, monkeypatch):
    table, later, detail = order_changes
    folder = run_folder(spark, "totals")
    daily_totals.enter(spark, folder, "base", daily_totals.contributions(spark.table(table)))

    def totals():
        return sorted(map(tuple, daily_totals.read_totals(spark, folder).collect()), key=str)

    with monkeypatch.context() as stopped:   # the run stops between the totals and the fact
        stopped.setattr(daily_totals, "merge_order_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_totals.apply_order_changes(spark, table, folder, later, detail, "may")
    for _ in range(2):
        daily_totals.apply_order_changes(spark, table, folder, later, detail, "may")
        assert totals() == sorted(map(tuple, reports.summarise_days(spark.table(table)).collect()), key=str)
    # The same changes under another name find the fact as it should be.
    daily_totals.apply_order_changes(spark, table, folder, later, detail, "again")
    assert {r[0]: r[3] for r in totals()} == {None: 1, "20160501": 2, "20160502": None, "20160503": 7, "20160504": 4}


def test_lines_are_read_once_for_the_changed_orders(spark, order_changes):
    table, later, detail = order_changes
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = detail.mapInArrow(counted, detail.schema)
    incremental.merge_order_changes(spark, table, later, lines)
    assert read.value == 6
    daily_totals.apply_order_changes(spark, table, run_folder(spark, "totals"), later, lines, "may")
    assert read.value == 12


def _files(spark, table):
    return {r[0]: r[1] for r in spark.table(table).select(
        "_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


def test_database_export_keeps_line_breaks_and_notices_losses(spark, monkeypatch):
    """Made-up texts that a careless CSV export would break."""
    name = run_database(spark, "texts")
    rows = [("a\nb", 1.5), ("a\r\nb", None), ('quo"te, and comma', 1e10), ("", 2.0), (None, None), ("ends \\", 0.1)]
    spark.createDataFrame(rows, "text string, number double").write.saveAsTable(f"{name}.odd_texts")
    spark.range(3).write.saveAsTable(f"{name}.other")
    root = run_folder(spark, "export")
    got = exports.export_database(spark, name, "odd%", root).collect()
    assert [tuple(r) for r in got] == [("odd_texts", 2, 6, 3)]
    monkeypatch.setattr(exports, "read_csv_text", lambda s, p, c, multiline: s.read.csv(p, header=True))
    with pytest.raises(RuntimeError, match="odd_texts differs"):
        exports.export_database(spark, name, "odd%", root + "-2")


def test_source_database_export(spark, tiny):
    assert_same_rows(exports.export_source_database(spark, tiny), exports.EXPORT_SOURCE_DATABASE_SQL, tiny)

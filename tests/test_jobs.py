"""End-to-end jobs: loads, daily loads, exports and audits against SQL, plus
replay, failure and round-trip behaviour."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_rows
from starload.plans import (exports, extracts, history, incremental,
                            layout, star)
from starload.plans.reports import sales_fact
from starload.plans.incremental import checkpoint_store
from starload.schemas import SALES_ORDER_FACT
from starload.session import run_database, run_folder
from starload.sources.checkpoints import CheckpointStore
from starload.sources.warehouse import read_declared


def test_backfill_matches_sql(spark, tiny):
    assert_same_rows(incremental.backfill_sales_fact_days(spark, tiny),
                     incremental.BACKFILL_FACT_SQL, tiny)


def test_backfill_export_matches_sql(spark, tiny):
    assert_same_rows(exports.backfill_export_days(spark, tiny), exports.BACKFILL_EXPORT_SQL, tiny)


# ------------------------------------------------------- replay and failure

def _fresh(spark, source_dir):
    src = star.source_database(spark, source_dir)
    tgt = run_database(spark, "star")
    return src, tgt, checkpoint_store(spark, tgt, source_dir)


def test_rerun_of_a_day_adds_no_duplicates_and_keeps_other_days(spark, tiny):
    src, tgt, store = _fresh(spark, tiny)
    incremental.backfill_days(spark, src, tgt, store, "2016-03-04 00:00:00")
    before = sorted(map(tuple, read_declared(spark, tgt, SALES_ORDER_FACT).collect()))
    incremental.run_daily_fact_load(spark, src, tgt, store, start="2016-03-02 00:00:00")
    after = sorted(map(tuple, read_declared(spark, tgt, SALES_ORDER_FACT).collect()))
    assert before == after
    assert store.get("sales_order_fact")["checkpoint"] == "2016-03-03 00:00:00"


def test_stop_and_resume_gives_the_same_rows(spark, tiny):
    src, tgt, store = _fresh(spark, tiny)
    incremental.backfill_days(spark, src, tgt, store, "2016-03-05 00:00:00")
    incremental.backfill_days(spark, src, tgt, store, "2016-03-09 00:00:00")
    once = incremental.backfill_sales_fact_days(spark, tiny, "2016-03-09 00:00:00")
    a = sorted(map(tuple, read_declared(spark, tgt, SALES_ORDER_FACT).collect()))
    b = sorted(map(tuple, once.collect()))
    assert a == b and store.get("sales_order_fact")["checkpoint"] == "2016-03-09 00:00:00"


def test_empty_day_writes_nothing_and_still_advances(spark, tiny):
    src, tgt, store = _fresh(spark, tiny)
    report = incremental.run_daily_fact_load(spark, src, tgt, store, start="2030-01-01")
    assert report.counts["rows_written"] == 0 and report.counts["lines_read"] > 0
    rec = store.get("sales_order_fact")
    assert (rec["checkpoint"], rec["last_checkpoint"], rec["status"]) == (
        "2030-01-02 00:00:00", "2030-01-01 00:00:00", "COMPLETED")


def test_missing_checkpoint_without_start_is_a_clear_error(spark):
    store = CheckpointStore(spark, run_database(spark, "state"))
    with pytest.raises(LookupError, match="no checkpoint"):
        store.next_day("sales_order_fact")


def test_failed_write_keeps_the_checkpoint(spark, tiny):
    src, tgt, store = _fresh(spark, tiny)
    spark.sql(f"DROP TABLE `{src}`.`sales_order_detail`")
    with pytest.raises(Exception):
        incremental.run_daily_fact_load(spark, src, tgt, store)
    assert store.get("sales_order_fact")["checkpoint"] == "2016-03-01 00:00:00"


def test_failed_registration_keeps_the_export_checkpoint(spark, tiny):
    db = run_database(spark, "export")
    store = checkpoint_store(spark, db, tiny)
    fact = sales_fact(spark, tiny)
    with pytest.raises(Exception):
        exports.export_days(spark, fact, store, run_folder(spark, "out"), f"`{db}`.`no_such_table`")
    assert store.get("sales_order_fact_export")["checkpoint"] == "2015-06-14 00:00:00"


def test_merge_twice_changes_nothing(spark, tiny):
    from starload.operators.dedupe import latest_version
    from starload.plans.star import fact_from_joined, join_orders_lines
    from starload.sources.tables import read_table
    from starload.sources.warehouse import ensure_fact_table, replace_days
    orders = read_table(spark, tiny, "sales_order")
    lines = read_table(spark, tiny, "sales_order_detail")
    cut = F.lit("2016-06-30 00:00:00").cast("timestamp_ntz")
    db = run_database(spark, "star")
    table = ensure_fact_table(spark, db, "by_day")
    first = fact_from_joined(join_orders_lines(
        latest_version(orders.where(F.col("updated_at") <= cut), "order_id"), lines))
    replace_days(first, table, [r[0] for r in first.select("date_key").distinct().collect()
                                if r[0] is not None])
    changes = orders.where(F.col("updated_at") > cut)
    incremental.merge_order_changes(spark, table, changes, lines)
    once = sorted(map(tuple, read_declared(spark, db, SALES_ORDER_FACT).collect()))
    incremental.merge_order_changes(spark, table, changes, lines)
    twice = sorted(map(tuple, read_declared(spark, db, SALES_ORDER_FACT).collect()))
    assert once == twice
    _, expected = duck_rows(incremental.MERGED_FACT_SQL, tiny)
    assert len(once) == len(expected)


# ------------------------------------------------------------ files

def test_export_table_text_round_trip(spark, tmp_path):
    from starload.plans.exports import export_table_csv
    db = run_database(spark, "src")
    # Made-up site rows with awkward text: commas, quotes, spaces, Unicode, empties.
    rows = [(1234.0, 1.0, "1 Main St, Unit 2", ' "Q" ', "Zürich", "", None),
            (1.0000000001e10, None, None, "", "  ", "x", "555-0000001")]
    spark.createDataFrame(rows, "site_id double, cust_id double, address string, city string, "
                          "state string, country string, phone string") \
        .write.saveAsTable(f"`{db}`.`customer_site`")
    back = export_table_csv(spark, db, "customer_site", str(tmp_path))
    got = sorted(map(tuple, back.collect()), key=lambda r: r[0])
    assert got == sorted([("1234.0", "1.0", "1 Main St, Unit 2", ' "Q" ', "Zürich", "", None),
                          ("1.0000000001E10", None, None, "", "  ", "x", "555-0000001")],
                         key=lambda r: r[0])
    files = [f for f in os.listdir(tmp_path / db / "customer_site") if f.endswith(".csv")]
    assert len(files) == 1


def test_csv_files_with_different_headers_fail(spark, tmp_path):
    from starload.sources.files import read_csv_header
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n3,4\n")
    with pytest.raises(Exception):
        read_csv_header(spark, str(tmp_path)).collect()


def test_single_file_and_one_file_per_partition(spark, sf):
    out = exports.sink_parquet_single_file(spark, sf)
    assert layout.data_files(out) == 1
    fact = exports.unload_fact_partitioned(spark, sf)
    per_dir = fact.select(F.input_file_name().alias("f"), "ship_mode").distinct() \
        .groupBy("ship_mode").count().collect()
    assert per_dir and all(r["count"] == 1 for r in per_dir)


def test_daily_export_folders_are_unpadded(spark, tiny):
    out = exports.unload_fact_incremental(spark, tiny)
    paths = {r[0] for r in out.select(F.input_file_name()).distinct().collect()}
    assert paths and all("/year=2015/month=6/day=14/" in p for p in paths)


def test_clustered_fact_groups_without_shuffle(spark, tiny):
    fact = layout.write_clustered_table(spark, tiny)
    plan = fact.groupBy("product_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


# ------------------------------------------------------------ estimators

def _exact(sql, source_dir):
    return duck_rows(sql, source_dir)[1]


def test_approx_distinct_sites_within_five_percent(spark, sf):
    got = {r.month: r.active_sites for r in extracts.approx_distinct_sites_by_month(spark, sf).collect()}
    exact = dict(_exact("SELECT strftime(order_date, '%Y-%m'), count(DISTINCT site_id) FROM sales_order "
                        "WHERE order_date IS NOT NULL GROUP BY 1", sf))
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_tolerance(spark, sf):
    got = {r.ship_mode: r for r in extracts.approx_line_value_quantiles(spark, sf).collect()}
    values = {}
    for mode, v in _exact(f"SELECT upper(trim(ship_mode)), CAST(extended_price AS DOUBLE) FROM "
                          f"({star.SALES_FACT_SQL}) WHERE extended_price IS NOT NULL", sf):
        values.setdefault(mode, []).append(v)
    assert set(got) == set(values)
    for mode, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= got[mode][name] <= vs[hi - 1]


def test_approx_top_products_within_tolerance(spark, sf):
    got = {r.product_id: r.est_share for r in extracts.approx_top_products(spark, sf).collect()}
    exact = {p: s for p, s in _exact("SELECT product_id, count(*) / sum(count(*)) OVER () FROM "
                                     "sales_order_detail WHERE product_id IS NOT NULL GROUP BY 1", sf)}
    assert all(p in got for p, s in exact.items() if s >= 0.01)
    assert all(exact[p] >= 0.009 and abs(got[p] - exact[p]) <= 0.001 for p in got)


def test_sample_fact_rows_tolerance_and_membership(spark, sf):
    sample = extracts.sample_fact_rows(spark, sf)
    again = extracts.sample_fact_rows(spark, sf)
    n = len(_exact(star.SALES_FACT_SQL, sf))
    got = sorted(map(tuple, sample.collect()))
    assert got == sorted(map(tuple, again.collect()))
    assert abs(len(got) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 5


def test_one_pass_range_load_equals_day_by_day(spark, tiny):
    src, tgt, store = _fresh(spark, tiny)
    incremental.backfill_days(spark, src, tgt, store, "2016-03-15 00:00:00", one_pass=True)
    assert store.get("sales_order_fact")["checkpoint"] == "2016-03-15 00:00:00"
    history = store.history().where("table_name = 'sales_order_fact'").count()
    assert history == 1 + 14
    got = sorted(map(tuple, read_declared(spark, tgt, SALES_ORDER_FACT).collect()))
    assert_same_rows(read_declared(spark, tgt, SALES_ORDER_FACT),
                     incremental.BACKFILL_FACT_SQL, tiny)
    # Replaying the range replaces the same days with the same rows.
    incremental.load_day_range(spark, src, tgt, store, "2016-03-15 00:00:00",
                               start="2016-03-01 00:00:00")
    assert sorted(map(tuple, read_declared(spark, tgt, SALES_ORDER_FACT).collect())) == got


def test_sample_draws_copies_independently(spark, sf):
    """Across seeds, a fact row that occurs twice is sometimes kept once."""
    from collections import Counter
    fact = Counter(map(tuple, sales_fact(spark, sf).collect()))
    copies = {r for r, n in fact.items() if n > 1}
    assert copies
    split = 0
    for seed in range(3):
        got = Counter(map(tuple, extracts.sample_fact_rows(spark, sf, 0.5, seed).collect()))
        assert all(n <= fact[r] for r, n in got.items())
        split += sum(1 for r in copies if got.get(r, 0) == 1)
    assert split > 0


def test_nightly_rerun_replaces_dimensions_and_moves_on_one_day(spark, tiny):
    src = star.source_database(spark, tiny)
    tgt = run_database(spark, "star")
    store = checkpoint_store(spark, tgt, tiny)
    first = dict(incremental.run_nightly(spark, src, tgt, store))
    second = dict(incremental.run_nightly(spark, src, tgt, store))
    for dim in ("supplier_dim", "product_dim", "customer_dim", "date_dim"):
        assert spark.table(f"`{tgt}`.`{dim}`").count() == first[dim] == second[dim]
    assert store.get("sales_order_fact")["checkpoint"] == "2016-03-03 00:00:00"
    fact = spark.table(f"`{tgt}`.`sales_order_fact`")
    assert fact.count() == first["sales_order_fact"] + second["sales_order_fact"]


def test_clustered_dimensions_are_sorted_by_key(spark, tiny):
    from pyspark.sql import functions as F
    layout.write_clustered_table(spark, tiny)
    db = [r.namespace for r in spark.sql("SHOW DATABASES").collect()
          if r.namespace.startswith("clustered_")][-1]
    for dim, key in (("product_dim", "product_id"), ("supplier_dim", "supplier_id"),
                     ("customer_dim", "cust_id"), ("date_dim", "date_key")):
        rows = spark.table(f"`{db}`.`{dim}`").select(
            F.input_file_name().alias("f"), key).collect()
        per_file = {}
        for r in rows:
            per_file.setdefault(r.f, []).append(r[key])
        for keys in per_file.values():
            present = [k for k in keys if k is not None]
            assert present == sorted(present)


def test_reconcile_flags_a_day_that_lost_rows(spark, tiny):
    from starload.plans.reconcile import reconcile_days
    from starload.sources.tables import read_table
    orders = read_table(spark, tiny, "sales_order")
    lines = read_table(spark, tiny, "sales_order_detail")
    lo, hi = dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 8)
    fact = sales_fact(spark, tiny).where((F.col("order_date") >= F.lit(lo)) &
                                         (F.col("order_date") < F.lit(hi)))
    days = [r[0] for r in fact.select("date_key").distinct().orderBy("date_key").collect()]
    assert days
    broken = fact.where(F.col("date_key") != days[0])
    got = {r.date_key: r for r in reconcile_days(broken, orders, lines, lo, hi).collect()}
    assert not got[days[0]].matches and got[days[0]].fact_rows == 0
    assert all(got[d].matches for d in days[1:])

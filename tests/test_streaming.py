"""Streaming jobs restart from stored progress without losing or repeating
rows, and end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starload.operators.dedupe import latest_version
from starload.operators.quality import late_rows
from starload.plans.star import build_sales_fact
from starload.schemas import SALES_ORDER_SCHEMA
from starload.sources.tables import read_table
from starload.streaming import  rows, upserts


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in stored row order; return the files'
    folder and the rows per file."""
    ordered = df.withColumn("__row", F.monotonically_increasing_id())
    ordered.repartitionByRange(parts, "__row").sortWithinPartitions("__row").drop("__row") \
        .write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _arrive(src_folder, files, dst_folder):
    os.makedirs(dst_folder, exist_ok=True)
    for f in files:
        os.link(os.path.join(src_folder, f), os.path.join(dst_folder, f))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upserts_replay_changes_nothing(spark, tiny, tmp_path):
    orders = read_table(spark, tiny, "sales_order")
    files = _split(orders, str(tmp_path / "all"), 3)
    src = str(tmp_path / "orders")
    _arrive(str(tmp_path / "all"), files, src)
    snap, ckpt = str(tmp_path / "snap"), str(tmp_path / "ckpt")
    first = _rows(upserts.stream_order_upserts(spark, src, snap, ckpt))
    # Replaying every batch into the same snapshot (a restart that lost its
    # progress) leaves it as it was.
    second = _rows(upserts.stream_order_upserts(spark, src, snap, str(tmp_path / "ckpt2")))
    assert first == second == _rows(latest_version(orders, "order_id"))


def test_dedupe_drops_copies_arriving_in_later_runs(spark, tiny, tmp_path):
    lines = read_table(spark, tiny, "sales_order_detail")
    files = _split(lines.unionByName(lines.limit(50)), str(tmp_path / "all"), 4)
    src = str(tmp_path / "lines")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for f in files:
        _arrive(str(tmp_path / "all"), [f], src)
        got = rows.stream_dedupe_lines(spark, src, out, ckpt)
    assert got.count() == lines.select("line_id").distinct().count()
    assert got.groupBy("line_id").count().where("count > 1").count() == 0


def test_late_alerts_match_the_batch_report(spark, tiny, tmp_path):
    orders = read_table(spark, tiny, "sales_order")
    files = _split(orders, str(tmp_path / "all"), 2)
    src = str(tmp_path / "orders")
    _arrive(str(tmp_path / "all"), files, src)
    got = rows.stream_late_order_alerts(spark, src, str(tmp_path / "out"), str(tmp_path / "c"))
    assert _rows(got) == _rows(late_rows(orders, 2))


def test_stopped_upsert_is_replayed_whole(spark, tmp_path):
    snap = str(tmp_path / "snap")
    # Made-up order versions: order 1 changes in the second batch.
    day = dt.datetime(2016, 1, 1)
    batch = lambda rows: spark.createDataFrame(
        [(i, 1.0, day, mode, day + dt.timedelta(days=v)) for i, mode, v in rows], SALES_ORDER_SCHEMA)
    upserts.merge_into_snapshot(batch([(1, "A", 1), (2, "A", 1)]), 0, snap)
    upserts.store_changes(batch([(1, "B", 2)]), 1, snap)
    (tmp_path / "snap" / "changes" / "n=1" / "_SUCCESS").unlink()  # as if the write had stopped
    modes = lambda: sorted((r.order_id, r.ship_mode) for r in upserts.read_snapshot(spark, snap).collect())
    assert modes() == [(1, "A"), (2, "A")]
    upserts.merge_into_snapshot(batch([(1, "B", 2)]), 1, snap)
    assert modes() == [(1, "B"), (2, "A")]
    assert upserts.fold_changes(spark, snap, most=1)
    upserts.merge_into_snapshot(batch([(1, "old", 0), (3, "C", 1)]), 2, snap)
    assert modes() == [(1, "B"), (2, "A"), (3, "C")]

"""The append-only checkpoint store."""

from __future__ import annotations

import datetime as dt

import pytest

from starload.session import run_database
from starload.sources.checkpoints import CheckpointStore


@pytest.fixture()
def store(spark):
    s = CheckpointStore(spark, run_database(spark, "state"))
    # Made-up checkpoint records for two targets.
    s.seed(spark.createDataFrame(
        [("fact", "2016-03-01 00:00:00", None, "COMPLETED"),
         ("export", "2015-06-14 00:00:00", "2015-06-13 00:00:00", "COMPLETED")],
        "table_name string, checkpoint string, last_checkpoint string, status string"))
    return s


def test_seed_only_once(spark, store):
    store.seed(spark.createDataFrame([("fact", "2020-01-01 00:00:00", None, "COMPLETED")],
                                     "table_name string, checkpoint string, "
                                     "last_checkpoint string, status string"))
    assert store.get("fact")["checkpoint"] == "2016-03-01 00:00:00"


def test_latest_record_wins_and_history_is_kept(store):
    store.advance("fact", dt.datetime(2016, 3, 1))
    store.advance("fact", dt.datetime(2016, 3, 2))
    current = {r.table_name: r.checkpoint for r in store.current().collect()}
    assert current == {"fact": "2016-03-03 00:00:00", "export": "2015-06-14 00:00:00"}
    assert store.history().where("table_name = 'fact'").count() == 3


def test_explicit_start_overrides_the_stored_day(store):
    assert store.next_day("fact", "2017-01-05") == dt.datetime(2017, 1, 5)
    assert store.next_day("fact") == dt.datetime(2016, 3, 1)


def test_range_records_one_row_per_day(store):
    end = store.advance_days("export", dt.datetime(2015, 6, 14), dt.datetime(2015, 6, 17))
    assert end == dt.datetime(2015, 6, 17)
    rows = sorted((r.seq, r.last_checkpoint, r.checkpoint)
                  for r in store.history().where("table_name = 'export'").collect())
    assert [r[1:] for r in rows[1:]] == [
        ("2015-06-14 00:00:00", "2015-06-15 00:00:00"),
        ("2015-06-15 00:00:00", "2015-06-16 00:00:00"),
        ("2015-06-16 00:00:00", "2015-06-17 00:00:00")]
    assert store.get("export")["checkpoint"] == "2015-06-17 00:00:00"

"""Fuzzy passages: chains, alignment, and planted copies."""

import random

import pyarrow as pa
import pytest

from starload.llm import repeat_removal
from starload.llm.common import WorkTables


def _prose(rng, n):
    return [f"w{rng.randrange(30_000)}" for _ in range(n)]


def test_a_kept_table_can_free_its_shuffle_files(spark):
    stored = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager() \
        .getAllFiles().mkString("\n").count(".data")
    df = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    before = stored()
    kept = WorkTables(spark, "freed").keep(df, "counts", free_shuffles=True)
    assert stored() <= before
    assert sorted(map(tuple, kept.collect())) == [(k, 100) for k in range(10)]


@pytest.mark.parametrize("find,column", [
                                         (repeat_removal._find_entries, "entries")])
def test_what_a_batch_sends_is_bounded_by_its_records(find, column):
    """However many ranges there are, a record brings one name at most, no longer than itself."""
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(700)) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(600)), "text": texts})

    def sent(ranges):
        rows = pa.Table.from_batches(list(find(ranges)(iter([batch]))))
        return sum(len(x) for c in ("names", column) for x in rows.column(c).to_pylist())

    assert sent(20_000) < 2 * sent(16)

"""The load-checkpoint store.

One logical record per target: ``checkpoint`` (the next day to load, as
``yyyy-MM-dd HH:mm:ss``), ``last_checkpoint`` and ``status``. The store is an
append-only table: every update adds a row with a higher sequence number and
readers take the latest row per target, so a failed or half-finished update
never erases the previous checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import format_checkpoint, parse_checkpoint
from starload.schemas import struct_of

STATE_SCHEMA = struct_of(
    "table_name string, checkpoint string, last_checkpoint string, status string, "
    "seq bigint, written_at timestamp")


class CheckpointStore:
    """Checkpoints kept in the catalog table ``<database>.<table>``.

    With a ``location`` the records live in that folder, and a later session
    whose catalog doesn't know the table opens them there.
    """

    def __init__(self, spark: SparkSession, database: str, table: str = "etl_checkpoint",
                 location: str | None = None):
        self.spark = spark
        self.name = f"`{database}`.`{table}`"
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({STATE_SCHEMA.toDDL()}) "
                  f"USING parquet{place}")

    def seed(self, records: DataFrame) -> None:
        """Copy checkpoint records (table_name, checkpoint, last_checkpoint,
        status) into the store, as sequence 0, unless the store already has
        rows."""
        if self.spark.table(self.name).limit(1).count():
            return
        (records.select("table_name", "checkpoint", "last_checkpoint", "status",
                        F.lit(0).cast("bigint").alias("seq"),
                        F.current_timestamp().alias("written_at"))
         .write.insertInto(self.name))

    def history(self) -> DataFrame:
        # Other sessions write here too, and this one may remember an older list of files.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def current(self) -> DataFrame:
        """The latest record per target."""
        w = Window.partitionBy("table_name").orderBy(F.col("seq").desc())
        return (self.history().withColumn("__rn", F.row_number().over(w))
                .where("__rn = 1").drop("__rn", "seq", "written_at"))

    def get(self, target: str) -> dict | None:
        rows = (self.history().where(F.col("table_name") == target)
                .orderBy(F.col("seq").desc()).limit(1).collect())
        return rows[0].asDict() if rows else None

    def next_day(self, target: str, start: str | dt.datetime | None = None) -> dt.datetime:
        """The day to load: an explicit ``start`` wins, else the stored
        checkpoint; with neither, a clear error."""
        if start is not None:
            return start if isinstance(start, dt.datetime) else parse_checkpoint(start)
        rec = self.get(target)
        if rec is None or not rec.get("checkpoint"):
            raise LookupError(
                f"no checkpoint stored for {target!r} and no start day given")
        return parse_checkpoint(rec["checkpoint"])

    def advance(self, target: str, loaded: dt.datetime, status: str = "COMPLETED") -> dt.datetime:
        """Record that ``loaded`` is done: checkpoint = loaded + 1 day."""
        nxt = loaded + dt.timedelta(days=1)
        self.put(target, format_checkpoint(nxt), format_checkpoint(loaded), status)
        return nxt

    def advance_days(self, target: str, first: dt.datetime, end: dt.datetime,
                     status: str = "COMPLETED") -> dt.datetime:
        """Record days ``first`` .. ``end`` - 1 as done, one record per day in
        order, written together; the checkpoint ends at ``end``."""
        days = (end - first).days
        if days <= 0:
            return first
        rec = self.history().agg(F.max("seq")).collect()[0][0]
        seq = 0 if rec is None else rec + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(target, format_checkpoint(first + dt.timedelta(days=i + 1)),
                 format_checkpoint(first + dt.timedelta(days=i)), status, seq + i, now)
                for i in range(days)]
        self.spark.createDataFrame(rows, STATE_SCHEMA).write.insertInto(self.name)
        return end

    def put(self, target: str, checkpoint: str, last_checkpoint: str | None,
            status: str) -> None:
        rec = self.history().agg(F.max("seq")).collect()[0][0]
        seq = 0 if rec is None else rec + 1
        row = [(target, checkpoint, last_checkpoint, status, seq,
                dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(row, STATE_SCHEMA).write.insertInto(self.name)

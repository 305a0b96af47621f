"""Physical layout of the star tables: clustering and compaction.

The fact is stored bucketed by ``product_id`` and sorted by ``date_key``
inside each bucket, so grouping or joining on ``product_id`` reads the
buckets in place with no shuffle of the fact. Dimensions are stored sorted
by their key. Compaction rewrites small files into fewer, larger ones. A reader
of a partition sees either all old files or all new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.star import (build_customer_dim, build_date_dim, build_product_dim,
                                 build_sales_fact, build_supplier_dim)
from starload.schemas import DIMENSIONS, SALES_ORDER_FACT, TableSpec
from starload.session import checkpointed, run_database
from starload.sources.tables import read_table, table_location
from starload.sources.warehouse import overwrite_partitions, qualified

#: Buckets of the clustered fact. Tables that are joined bucket by bucket need the
#: same number, so it doesn't follow the session; raise it with the size of the fact.
BUCKETS = 64
#: Files below this size are worth merging.
SMALL_FILE_BYTES = 64 * 2 ** 20
#: Files of the layout by two keys. Fewer than the least couldn't separate both keys.
LEAST_FILES = 128
ROWS_PER_FILE = 4_000_000


def write_bucketed_fact(fact: DataFrame, database: str, buckets: int = BUCKETS,
                        table: str = "sales_order_fact_clustered") -> str:
    """Write the fact as ``buckets`` buckets by product_id, each sorted by
    date_key over all its files.

    Rows are range-partitioned on their bucket and date first. A task then
    holds a few whole buckets or a part of a large one (a product that is on
    many lines), so there are at most as many files as tasks and buckets.
    """
    name = qualified(database, table)
    bucket = F.pmod(F.hash("product_id"), F.lit(buckets))
    (fact.repartitionByRange(bucket, "date_key", "order_id", "line_id")
     .write.mode("overwrite").format("parquet")
     .bucketBy(buckets, "product_id").sortBy("date_key").saveAsTable(name))
    return name


def write_sorted_dimension(dim: DataFrame, database: str, spec: TableSpec) -> str:
    """Write a dimension range-partitioned and sorted by its key."""
    name = qualified(database, spec.name)
    (dim.repartitionByRange(spec.key).sortWithinPartitions(spec.key)
     .write.mode("overwrite").format("parquet").saveAsTable(name))
    return name


def write_clustered_star(spark: SparkSession, database: str, fact: DataFrame,
                         dims: dict[str, DataFrame], buckets: int = BUCKETS) -> str:
    """Write the clustered fact and every given dimension sorted by key."""
    for spec in DIMENSIONS:
        if spec.name in dims:
            write_sorted_dimension(dims[spec.name], database, spec)
    return write_bucketed_fact(fact, database, buckets)


def data_files(df: DataFrame) -> int:
    """Number of distinct data files a DataFrame reads."""
    return df.select(F.input_file_name().alias("f")).distinct().count()


def compact_days(spark: SparkSession, table: str, date_keys: list[str],
                 max_files: int = 1, small: int = SMALL_FILE_BYTES) -> int:
    """Compact the given ``date_key`` partitions that hold more than
    ``max_files`` files of under ``small`` bytes; returns how many partitions
    were rewritten."""
    files = spark.table(table).where(F.col("date_key").isin(date_keys)) \
        .select("date_key", "_metadata.file_path", "_metadata.file_size").distinct() \
        .where(F.col("file_size") < small)
    crowded = [r["date_key"] for r in files.groupBy("date_key").count()
               .where(F.col("count") > max_files).collect()]
    if crowded:
        compact_table(spark, table, partitions=crowded)
    return len(crowded)


def partition_stats(fact: DataFrame) -> DataFrame:
    """Rows, files and bytes that a by-day table reads for each ``date_key``.

    One pass over the files' row counts; nothing of the table changes.
    """
    files = fact.groupBy("date_key", "_metadata.file_path", "_metadata.file_size") \
        .agg(F.count("*").alias("rows"))
    return files.groupBy("date_key").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"),
                                         F.sum("file_size").alias("bytes"))


def compact_table(spark: SparkSession, table: str, partitions: list[str] | None = None,
                  sort_key: str = SALES_ORDER_FACT.sort_key, target_files: int | None = None
                  ) -> dict[str, int]:
    """Rewrite a table (or some of its ``date_key`` partitions) into fewer,
    larger files sorted by ``sort_key``, keeping every row.

    Partitions keep their folders, so a session that finds the table by its files
    reads the compacted ones and whatever is written after them. A partition's new
    files are written aside and take the place of its old ones at once. A table
    without partitions gets a new folder, and its old files stay for readers still
    using them. Row counts before and after are compared.
    """
    current = spark.table(table)
    part_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    selected = current
    if partitions is not None and part_cols:
        selected = current.where(F.col(part_cols[0]).isin(partitions))
    before = selected.count()
    if not before:
        return {"rows": 0, "files_after": 0}
    # Range-partition on the sort key (plus a tiebreak, so one large day can
    # still be split between tasks): each output file holds one contiguous,
    # sorted key range, and adaptive execution merges small ranges.
    keys = part_cols + [sort_key] + [c for c in ("product_id", "line_id")
                                      if c in selected.columns and c not in part_cols]

    def shaped(rows: DataFrame) -> DataFrame:
        if target_files:
            return rows.repartitionByRange(target_files, *keys).sortWithinPartitions(*keys)
        return rows.orderBy(*keys)

    if part_cols:
        # The partitions are computed from themselves: cut the lineage first.
        overwrite_partitions(shaped(checkpointed(selected)), table)
    else:
        new_root = f"{table_location(spark, table).rstrip('/')}/_compacted-{uuid.uuid4().hex[:12]}"
        shaped(selected).write.mode("errorifexists").format("parquet").save(new_root)
        _same_count(table, before, spark.read.parquet(new_root).count())
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_root}'")
    spark.catalog.refreshTable(table)
    compacted = spark.table(table)
    if partitions is not None and part_cols:
        compacted = compacted.where(F.col(part_cols[0]).isin(partitions))
    after = compacted.count()
    _same_count(table, before, after)
    return {"rows": after, "files_after": data_files(compacted)}


def _same_count(table: str, before: int, after: int) -> None:
    if after != before:
        raise RuntimeError(f"compaction of {table} changed the row count: {before} -> {after}")


def interleaved(columns: list[Column], bits: int) -> Column:
    """One number from several small ones, taking a bit of each in turn, highest first."""
    out = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for column in columns:
            out = F.shiftleft(out, 1).bitwiseOR(F.shiftright(column, bit).bitwiseAND(F.lit(1)))
    return out


def write_two_key_fact(fact: DataFrame, database: str, files: int | None = None,
                       table: str = "sales_order_fact_two_keys", bits: int = 6) -> str:
    """Write the fact so that few files hold any one product, and few any one day.

    Products and days are each cut into ranges of about equal numbers of rows, and rows
    are sorted by the interleaved bits of both range numbers: a file covers a small
    block of products and days. Rows without a product or day stand first. ``files``
    defaults to one per ``ROWS_PER_FILE`` rows, at least ``LEAST_FILES``. Readers that
    filter on either column skip the other files by the bounds in their footers.
    """
    name = qualified(database, table)
    keys = {"product_id": F.col("product_id").cast("double"), "date_key": F.col("date_key").cast("double")}
    numbers = fact.select(*[value.alias(key) for key, value in keys.items()])
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    borders = numbers.approxQuantile(list(keys), steps, 1 / 2 ** (bits + 3))
    # The number of borders at or below a value; a value on many rows takes up several.
    ranges = [sum((F.when(value >= border, 1).otherwise(0) for border in found), F.lit(0))
              for value, found in zip(keys.values(), borders)]
    files = files or max(LEAST_FILES, fact.count() // ROWS_PER_FILE)
    place = [interleaved(ranges, bits), F.col("product_id"), F.col("date_key"), F.xxhash64("order_id", "line_id")]
    (fact.repartitionByRange(files, *place).sortWithinPartitions("product_id", "date_key")
     .write.mode("overwrite").format("parquet").saveAsTable(name))
    return name


def write_fact_two_key_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact by product and day alike; return it with each row's file."""
    fact = checkpointed(build_sales_fact(read_table(spark, source_dir, "sales_order"),
                                         read_table(spark, source_dir, "sales_order_detail")))
    name = write_two_key_fact(fact, run_database(spark, "two_keys"))
    return spark.table(name).select(*SALES_ORDER_FACT.names, F.col("_metadata.file_name").alias("data_file"))


def write_clustered_table(spark: SparkSession, source_dir: str,
                          buckets: int = BUCKETS) -> DataFrame:
    """Write the star tables in their clustered layout; return the fact
    table read back (columns in declared order)."""
    def read(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    db = run_database(spark, "clustered")
    orders = read("sales_order")
    dims = {
        "product_dim": build_product_dim(read("product"), read("product_category")),
        "supplier_dim": build_supplier_dim(read("supplier_master")),
        "customer_dim": build_customer_dim(read("customer_site"), read("customer_master")),
        "date_dim": build_date_dim(spark, orders),
    }
    fact = build_sales_fact(orders, read("sales_order_detail"))
    name = write_clustered_star(spark, db, fact, dims, buckets)
    return spark.table(name).select(*SALES_ORDER_FACT.names)

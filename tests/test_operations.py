"""Single-operator jobs match their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from starload.plans import exports, operations as ops

CASES = [
    (ops.scan_catalog_table, ops.SCAN_CATALOG_TABLE_SQL),
    (ops.sink_parquet_partitioned, ops.SINK_PARQUET_PARTITIONED_SQL),
    (ops.sink_csv_single_file, ops.SINK_CSV_SINGLE_FILE_SQL),
    (ops.sink_catalog_table, ops.SINK_CATALOG_TABLE_SQL),
    (ops.repartition_by_columns, ops.REPARTITION_BY_COLUMNS_SQL),
    (ops.create_star_tables, ops.CREATE_STAR_TABLES_SQL),
    (exports.partition_add, exports.PARTITION_ADD_SQL),
    (ops.apply_mapping, ops.APPLY_MAPPING_SQL),
    (ops.select_fields, ops.SELECT_FIELDS_SQL),
    (ops.add_computed_columns, ops.ADD_COMPUTED_COLUMNS_SQL),
    (ops.filter_partition, ops.FILTER_PARTITION_SQL),
    (ops.sql_transform, ops.SQL_TRANSFORM_SQL),
    (ops.join_inner_keys, ops.JOIN_INNER_KEYS_SQL),
    (ops.join_star_broadcast, ops.JOIN_STAR_BROADCAST_SQL),
    (ops.count_rows, ops.COUNT_ROWS_SQL),
    (ops.extended_price, ops.EXTENDED_PRICE_SQL),
    (ops.profit, ops.PROFIT_SQL),
    (ops.round_half_even, ops.ROUND_HALF_EVEN_SQL),
    (ops.cast_numeric, ops.CAST_NUMERIC_SQL),
    (ops.date_key, ops.DATE_KEY_SQL),
    (ops.date_parts, ops.DATE_PARTS_SQL),
    (ops.incremental_slice, ops.INCREMENTAL_SLICE_SQL),
    (ops.incremental_advance, ops.INCREMENTAL_ADVANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operation_matches_sql(spark, tiny, job, sql):
    assert_same_rows(job(spark, tiny), sql, tiny)


def test_star_join_broadcasts_every_dimension(spark, tiny):
    plan = ops.join_star_broadcast(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan.split("BroadcastHashJoin")[0]


def write_sites(spark, folder, site_id: float, cust_id: float) -> str:
    """A source folder with one customer site, made up for the test."""
    spark.createDataFrame([(site_id, cust_id, "Bern", "031")], "site_id double, cust_id double, city string, phone string") \
        .write.parquet(f"{folder}/customer_site.parquet")
    return str(folder)


def test_mapping_keeps_ids_beyond_32_bits(spark, tmp_path):
    sites = write_sites(spark, tmp_path, 2.0 ** 31 + 7, 5e12)
    assert ops.apply_mapping(spark, sites).collect() == [(2 ** 31 + 7, 5 * 10 ** 12, "Bern", "031")]


def test_numeric_cast_keeps_ids_beyond_32_bits(spark, tmp_path):
    sites = write_sites(spark, tmp_path, 2.0 ** 31 + 7, 5e12)
    assert ops.cast_numeric(spark, sites).collect() == [(2 ** 31 + 7, 5 * 10 ** 12)]

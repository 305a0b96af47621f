"""Row-level streaming jobs: late-order alerts and line deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.quality import late_rows
from starload.schemas import SALES_ORDER_DETAIL_SCHEMA, SALES_ORDER_SCHEMA
from starload.streaming.common import read_parquet_stream, run_until_caught_up


def stream_late_order_alerts(spark: SparkSession, orders_path: str, output: str,
                             checkpoint: str, min_days: int = 2,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Append an alert for every order row written ``min_days`` or more
    after its order day; copies alert again."""
    alerts = late_rows(read_parquet_stream(spark, orders_path, SALES_ORDER_SCHEMA,
                                           max_files_per_trigger), min_days)
    writer = alerts.writeStream.format("parquet").option("path", output).outputMode("append")
    run_until_caught_up(spark, writer, checkpoint)
    return spark.read.schema(alerts.schema).parquet(output)


def stream_dedupe_lines(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Pass on each line_id the first time it is seen, however late a copy
    arrives; the seen keys are kept in the state store across restarts."""
    lines = read_parquet_stream(spark, lines_path, SALES_ORDER_DETAIL_SCHEMA,
                                max_files_per_trigger)
    first = lines.dropDuplicates(["line_id"])
    writer = first.writeStream.format("parquet").option("path", output).outputMode("append")
    run_until_caught_up(spark, writer, checkpoint)
    return spark.read.schema(lines.schema).parquet(output)

"""starload: load and export a star-schema sales warehouse with Spark.

The package turns an operational sales database (order headers, order lines,
customers, sites, products, categories, suppliers) into a star schema of four
dimensions and one fact table, loads the fact in full or one checkpointed day
at a time, converts header CSV to partitioned Parquet, exports tables to
files, and keeps partitions, file layout and row-count audits in order.

Every job is a lazy DataFrame plan followed by one write; transforms take and
return DataFrames and the caller owns the ``SparkSession``.

Sub-packages:

* ``functions``  column expressions: money measures, date keys and parts, casts.
* ``operators``  DataFrame-to-DataFrame building blocks: mapping, joins,
  filters, deduplication, ranking, quality checks, approximate statistics.
* ``sources``    reading and writing: catalog tables, CSV, Parquet, JDBC,
  partitions and the load-checkpoint store.
* ``plans``      end-to-end jobs: dimension and fact loads, daily loads,
  exports, layout, reports and audits.
* ``streaming``  Structured Streaming versions of the fact ingest and of the
  order-change, deduplication and alerting jobs.
"""

__version__ = "0.1.0"

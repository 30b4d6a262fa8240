"""The sales store: distinct tickets bucketed by sale_id.

Every report counts a sale once, so over raw tickets each one starts with a
shuffle of the scanned columns by sale_id. Written once as a table bucketed
(and sorted) by sale_id, the same deduplication runs inside each bucket: Spark
reads the buckets as hash-partitioned by sale_id, the ``distinct`` needs no
exchange, and neither do joins on sale_id (voids, integrity checks). Reports
take the store table in place of the raw tickets unchanged; date filters still
reach the scan.

The table lives at an explicit path (in the shared folder of the cluster) and
is registered in the session catalog by name, so a later session re-attaches it
with ``open_sales_store`` without rewriting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.schemas import TICKETS

STORE_TABLE = "daybook_sales"


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TICKETS.fields)


def write_sales_store(tickets: DataFrame, path: str, buckets: int,
                      table: str = STORE_TABLE) -> DataFrame:
    """Write the distinct tickets bucketed by sale_id to ``path`` and return the table.

    Choose ``buckets`` so one bucket holds a few hundred MB; the write is the
    one shuffle of the tickets by sale_id that all later reports reuse.
    """
    spark = tickets.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    (tickets.select(*TICKETS.names).distinct()
     .write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, "sale_id").sortBy("sale_id").saveAsTable(table))
    return spark.table(table)


def open_sales_store(spark: SparkSession, path: str, buckets: int,
                     table: str = STORE_TABLE) -> DataFrame:
    """Attach an existing sales store at ``path`` under ``table`` and return it."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{table}` ({_ddl_columns()}) USING parquet "
        f"CLUSTERED BY (sale_id) SORTED BY (sale_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)

"""Writers for the tables and documents the jobs publish.

Partitioned writes go through Spark's ``rebalance`` hint on the partition
columns: adaptive execution then coalesces small days into one file and splits
a hot day into several, so neither thousands of tiny files nor one oversized
task come out of a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...],
                      mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write parquet partitioned by ``partition_cols``.

    With ``dynamic`` (the default) an overwrite replaces only the partitions
    present in ``df``; every other partition of the table stays as it was.
    """
    writer = (df.hint("rebalance", *partition_cols).write.mode(mode)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
              .partitionBy(*partition_cols))
    writer.parquet(path)


def write_document(df: DataFrame, path: str) -> None:
    """Write a one-row document frame as JSON lines (one file)."""
    df.coalesce(1).write.mode("overwrite").json(path)

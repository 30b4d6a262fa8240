"""Sales as counted by every report: one row per sale_id.

A replayed export can store a sale more than once; the copies are identical in
every column, so a sale is counted once by keeping the distinct rows of the
columns a report needs (sale_id always among them). Keeping the report's date
filter *below* the deduplication lets the filter reach the parquet scan, and
deduplicating on sale_id hashes evenly even when one product or one day is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FIGURE_COLUMNS = ("sale_date", "product_id", "quantity", "total")


def in_days(df: DataFrame, column: str, start: dt.date | None = None,
            end: dt.date | None = None) -> DataFrame:
    """Rows whose ``column`` lies in [start, end] (either bound may be open)."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end))
    return df


def distinct_sales(tickets: DataFrame, columns=FIGURE_COLUMNS,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row per sale_id with ``columns``, for sale_date in [start, end]."""
    cols = list(dict.fromkeys(["sale_id", *columns]))
    return in_days(tickets, "sale_date", start, end).select(*cols).distinct()


def sale_figures() -> list[Column]:
    """transactions, units and revenue of a group of distinct sales."""
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total").alias("revenue"),
    ]


def zero_filled(df: DataFrame) -> DataFrame:
    """Unsold rows of an outer join get 0 figures instead of nulls."""
    return (df.withColumn("transactions", F.coalesce("transactions", F.lit(0)).cast("bigint"))
              .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
              .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")))

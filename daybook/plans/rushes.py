"""Rushes at the counter: unbroken runs of sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import sum_money
from daybook.operators.sales import distinct_sales

MAX_GAP = dt.timedelta(minutes=5)


def rush_periods(tickets: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Runs of sales in which the next sale comes at most ``max_gap`` after the one before.

    Sales are first added up by moment and the runs found within each day, in parallel. What
    is left, a few runs a day however many sales there are, is joined over midnight.
    """
    sales = distinct_sales(tickets, ("sale_ts", "quantity", "total"))
    moments = sales.groupBy("sale_ts").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"), sum_money("total").alias("revenue"))
    by_day = Window.partitionBy(F.to_date("sale_ts")).orderBy("sale_ts")
    within_days = _joined(moments.withColumn("ended_at", F.col("sale_ts")), by_day, "sale_ts", max_gap, [F.to_date("sale_ts")])
    return _joined(within_days, Window.orderBy("started_at"), "started_at", max_gap, []).select(
        "started_at", "ended_at", "transactions", "units", "revenue")


def _joined(runs: DataFrame, order, start: str, max_gap: dt.timedelta, keys: list) -> DataFrame:
    """Join runs that follow each other within ``max_gap``, in the given order."""
    pause = F.col(start) - F.lag("ended_at").over(order)
    numbered = (runs.withColumn("starts", F.coalesce(pause > F.lit(max_gap), F.lit(True)).cast("int"))
                .withColumn("run", F.sum("starts").over(order)))
    return numbered.groupBy("run", *keys).agg(
        F.min(start).alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("transactions").cast("bigint").alias("transactions"), F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"))


# DuckDB statement of the runs, used as an independent check.
RUSH_PERIODS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_ts, quantity, total FROM tickets),
g AS (SELECT *, coalesce(sale_ts - lag(sale_ts) OVER (ORDER BY sale_ts) > INTERVAL 5 MINUTE, true)::INT AS b FROM s),
r AS (SELECT *, sum(b) OVER (ORDER BY sale_ts) AS run FROM g)
SELECT min(sale_ts) AS started_at, max(sale_ts) AS ended_at, count(*)::BIGINT AS transactions,
       sum(quantity)::BIGINT AS units, sum(total) AS revenue
FROM r GROUP BY run
"""

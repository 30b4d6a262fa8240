"""Reports over rolling windows, from small stored summaries by day.

The store has one row per day, product and ticket total: how many tickets and units. It
grows with the days and the price list, not with the sales, and every window is answered
from it alone. New days are added by reading the tickets of their months only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.operators.catalog import active
from daybook.operators.sales import distinct_sales
from daybook.operators.summary import read_or_empty
from daybook.sources.sinks import write_partitioned

DAY_SUMMARY = "sale_date date, product_id bigint, total decimal(10,2), transactions bigint, units bigint"

RANKED_DAYS = 31
TOP = 10
PROFILE_DAYS = (7, 31)


def write_day_summaries(tickets: DataFrame, store: str, since: dt.date | None = None) -> None:
    """Summarise the tickets by day; with ``since``, only the months from that day on are read and replaced."""
    start = since and since.replace(day=1)
    sales = distinct_sales(tickets, ("sale_date", "product_id", "total", "quantity"), start)
    rows = sales.groupBy("sale_date", "product_id", "total").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("units"))
    write_partitioned(rows.withColumn("sale_month", F.trunc("sale_date", "MM")), store, ["sale_month"])


def read_day_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries; empty before the first run."""
    return read_or_empty(spark, store, DAY_SUMMARY).drop("sale_month")


def _business_days(summaries: DataFrame) -> DataFrame:
    """The days with tickets, numbered in order."""
    return summaries.select(F.col("sale_date").alias("day")).distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("day")))


def _sent_ahead(rows: DataFrame, days: int) -> DataFrame:
    """Each row for its own day and the ``days`` - 1 after it, with its ``age`` there."""
    return rows.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn(
        "day", F.date_add("sale_date", F.col("age")))


def bestseller_history(summaries: DataFrame, products: DataFrame) -> DataFrame:
    """The ten best sellers of the 31 days up to each business day, and how they moved.

    Active products count, by units, then revenue, then id. ``previous_rank`` is the rank on
    the business day before; ``days_in_top`` counts the business days in a row among the ten.
    """
    daily = (summaries.join(active(products).select("product_id"), "product_id", "left_semi")
             .groupBy("sale_date", "product_id").agg(
                 F.sum("units").alias("units"), F.sum(F.col("total") * F.col("transactions")).alias("revenue")))
    sums = _sent_ahead(daily, RANKED_DAYS).groupBy("day", "product_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    best = Window.partitionBy("day").orderBy(F.desc("units"), F.desc("revenue"), "product_id")
    ranked = (sums.join(_business_days(summaries), "day").withColumn("rank", F.row_number().over(best))
              .filter(F.col("rank") <= TOP))
    product = Window.partitionBy("product_id").orderBy("number")
    run = Window.partitionBy("product_id", "run").orderBy("number")
    stayed = F.lag("number").over(product) == F.col("number") - 1
    return (ranked.withColumn("previous_rank", F.when(stayed, F.lag("rank").over(product)))
            .withColumn("run", F.col("number") - F.row_number().over(product))
            .select("day", "rank", "product_id", "units", "revenue", "previous_rank",
                    F.row_number().over(run).cast("bigint").alias("days_in_top")))


def rolling_sales_profile(summaries: DataFrame, windows: tuple[int, ...] = PROFILE_DAYS) -> DataFrame:
    """Ticket sizes and the coming and going of products in the windows that end on each business day.

    ``median_total`` and ``p90_total`` are the lowest totals that at least 50% and 90% of
    the tickets do not exceed. Products are new, kept or lost against the window of equal
    length before.
    """
    days = _business_days(summaries).select("day")
    length = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    totals = summaries.groupBy("sale_date", "total").agg(F.sum("transactions").alias("n"))
    sizes = (_sent_ahead(totals, max(windows)).select("day", "age", "total", "n", length)
             .filter("age < window_days").groupBy("day", "window_days", "total").agg(F.sum("n").alias("n")))
    window = Window.partitionBy("day", "window_days")
    so_far = F.sum("n").over(window.orderBy("total"))
    ranked = sizes.withColumns({"so_far": so_far, "all": F.sum("n").over(window)})
    at_least = lambda percent: F.min(F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("total"))).cast("double")
    profile = ranked.groupBy("day", "window_days").agg(
        F.max("all").cast("bigint").alias("transactions"), at_least(50).alias("median_total"), at_least(90).alias("p90_total"))

    sold = _sent_ahead(summaries.select("sale_date", "product_id").distinct(), 2 * max(windows))
    seen = (sold.select("day", "age", "product_id", length).filter("age < 2 * window_days")
            .groupBy("day", "window_days", "product_id").agg(
                F.bool_or(F.col("age") < F.col("window_days")).alias("now"),
                F.bool_or(F.col("age") >= F.col("window_days")).alias("before")))
    moves = seen.groupBy("day", "window_days").agg(
        F.count_if(F.expr("now and not before")).alias("new_products"), F.count_if(F.expr("now and before")).alias("kept_products"),
        F.count_if(F.expr("before and not now")).alias("lost_products"))
    return (profile.join(days, "day", "left_semi").join(moves, ["day", "window_days"])
            .select("day", "window_days", "transactions", "median_total", "p90_total",
                    "new_products", "kept_products", "lost_products"))


# DuckDB statements of what the reports return, used as independent checks.
BESTSELLER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total FROM tickets),
n AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM (SELECT DISTINCT sale_date AS day FROM s)),
d AS (SELECT sale_date, product_id, sum(quantity) AS u, sum(total) AS r FROM s
      WHERE product_id IN (SELECT product_id FROM products WHERE active) GROUP BY ALL),
w AS (SELECT n.day, n.k, d.product_id, sum(u) AS units, sum(r) AS revenue
      FROM n JOIN d ON d.sale_date BETWEEN n.day - 30 AND n.day GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY units DESC, revenue DESC, product_id) AS rank FROM w
      QUALIFY rank <= 10),
g AS (SELECT *, k - row_number() OVER (PARTITION BY product_id ORDER BY k) AS run FROM t)
SELECT g.day, g.rank::INTEGER AS rank, g.product_id, g.units::BIGINT AS units, g.revenue, p.rank::INTEGER AS previous_rank,
       row_number() OVER (PARTITION BY g.product_id, g.run ORDER BY g.k)::BIGINT AS days_in_top
FROM g LEFT JOIN t p ON p.product_id = g.product_id AND p.k = g.k - 1
"""

ROLLING_SALES_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, total FROM tickets),
n AS (SELECT day, w FROM (SELECT DISTINCT sale_date AS day FROM s), (VALUES (7), (31)) v(w)),
q AS (SELECT n.day, n.w, count(*) AS c, quantile_disc(total, 0.5) AS m, quantile_disc(total, 0.9) AS p
      FROM n JOIN s ON s.sale_date > n.day - n.w AND s.sale_date <= n.day GROUP BY ALL),
d AS (SELECT DISTINCT sale_date, product_id FROM s),
f AS (SELECT n.day, n.w, d.product_id, bool_or(d.sale_date > n.day - n.w) AS a, bool_or(d.sale_date <= n.day - n.w) AS b
      FROM n JOIN d ON d.sale_date > n.day - 2 * n.w AND d.sale_date <= n.day GROUP BY ALL)
SELECT q.day, q.w::INTEGER AS window_days, any_value(c)::BIGINT AS transactions, any_value(m)::DOUBLE AS median_total,
       any_value(p)::DOUBLE AS p90_total, count(*) FILTER (WHERE a AND NOT b)::BIGINT AS new_products,
       count(*) FILTER (WHERE a AND b)::BIGINT AS kept_products, count(*) FILTER (WHERE b AND NOT a)::BIGINT AS lost_products
FROM q JOIN f ON f.day = q.day AND f.w = q.w GROUP BY q.day, q.w
"""

"""The day-by-product summary of sales and what derives from it.

Every figure the daily, weekly, monthly and product reports show composes from
one row per (sale_date, product_id): counts and sums add up, minima and maxima
combine, averages are sum / count and the number of distinct products of a day
is the number of its rows. The summary is tiny next to the tickets (days x
catalog), so reports built on it shuffle almost nothing after the first
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import sum_money
from daybook.functions.time import seconds_of_day

ROLLUP_KEYS = ("sale_date", "product_id")

# Columns of the published day-by-product summary.
ROLLUP_COLUMNS = (
    "sale_date", "product_id", "transactions", "units", "revenue", "min_total",
    "max_total", "sum_unit_price", "min_unit_price", "max_unit_price",
    "first_sale_ts", "last_sale_ts",
)

# Extra columns kept internally: earliest and latest time of day, in seconds
# since midnight (format with functions.time.clock_text).
# The time of day can differ from the order of sale_ts because a late-evening
# sale may be booked on the next business day.
TIME_COLUMNS = ("first_time", "last_time")

ROLLUP_SALE_COLUMNS = ("sale_date", "product_id", "quantity", "unit_price", "total", "sale_ts")


def day_product_rollup(sales: DataFrame, keys=ROLLUP_KEYS) -> DataFrame:
    """Summarise distinct sales per ``keys`` (default day x product).

    Only the figures whose input columns are present are computed, so a caller
    that does not need prices does not carry them through the deduplication.
    """
    have = set(sales.columns)
    aggs = [F.count(F.lit(1)).alias("transactions")]
    if "quantity" in have:
        aggs.append(F.sum("quantity").cast("bigint").alias("units"))
    if "total" in have:
        aggs += [F.sum("total").alias("revenue"), F.min("total").alias("min_total"),
                 F.max("total").alias("max_total")]
    if "unit_price" in have:
        aggs += [F.sum("unit_price").alias("sum_unit_price"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price")]
    if "sale_ts" in have:
        tod = seconds_of_day("sale_ts")
        aggs += [F.min("sale_ts").alias("first_sale_ts"), F.max("sale_ts").alias("last_sale_ts"),
                 F.min(tod).alias("first_time"), F.max(tod).alias("last_time")]
    return sales.groupBy(*keys).agg(*aggs)


def combine_rollup(rollup: DataFrame, keys=ROLLUP_KEYS) -> DataFrame:
    """Merge summary rows that share ``keys`` (e.g. stored rows plus a new slice)."""
    return rollup.groupBy(*keys).agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
        sum_money("sum_unit_price").alias("sum_unit_price"),
        F.min("min_unit_price").alias("min_unit_price"),
        F.max("max_unit_price").alias("max_unit_price"),
        F.min("first_sale_ts").alias("first_sale_ts"),
        F.max("last_sale_ts").alias("last_sale_ts"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def day_totals(rollup: DataFrame, key: str = "sale_date") -> DataFrame:
    """Per-day figures from the summary: one row per day with sales."""
    have = set(rollup.columns)
    aggs = [F.sum("transactions").cast("bigint").alias("transactions"),
            F.count(F.lit(1)).alias("distinct_products")]
    if "units" in have:
        aggs.append(F.sum("units").cast("bigint").alias("units"))
    if "revenue" in have:
        aggs += [sum_money("revenue").alias("revenue"), F.min("min_total").alias("min_total"),
                 F.max("max_total").alias("max_total")]
    if "first_sale_ts" in have:
        aggs += [F.min("first_sale_ts").alias("first_sale_ts"),
                 F.max("last_sale_ts").alias("last_sale_ts"),
                 F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")]
    return rollup.groupBy(key).agg(*aggs)

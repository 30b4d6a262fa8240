"""Learning from the sales history: how good the weekly forecast has been, and
how many units of each product the next weeks will need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.sales import distinct_sales
from daybook.plans.periods import day_figures

METRICS = ("revenue", "units", "transactions")

#: Days of history that a demand forecast may average over; the best one is learned.
HISTORY_DAYS = (28, 56, 112, 224)
HORIZON_DAYS = 30
WEEK = 7

#: Days whose forecast errors a range is learned from, how many there must be, and the spread before that.
LEARNED_DAYS = 365
LEAST_WEEKS = 14
FIRST_SPREAD = 0.3


def _weeks_around(tickets: DataFrame) -> DataFrame:
    """Figures of the week up to each business day (``known_``) and of the week after it (``actual_``).

    Each day's figures are sent to the days whose forecast (that day and the six
    after it) or outcome (the seven before it) they belong to, so one aggregation by
    day gives both, with no ordering over the whole history.
    """
    days = day_figures(tickets, None, None)
    offsets = F.sequence(F.lit(-WEEK), F.lit(WEEK - 1))
    spread = days.select("sale_date", *METRICS, F.explode(offsets).alias("offset"))
    known, own = F.col("offset") >= 0, F.col("offset") == 0
    sums = spread.groupBy(F.date_add("sale_date", F.col("offset")).alias("day")).agg(
        F.count_if(own).alias("is_business_day"), F.count_if(known).alias("days_known"),
        *[F.sum(F.when(known, F.col(m))).cast("decimal(38,10)").alias(f"known_{m}") for m in METRICS],
        *[F.coalesce(F.sum(F.when(~known, F.col(m))), F.lit(0)).alias(f"actual_{m}") for m in METRICS])
    return sums.filter("is_business_day > 0")


def backtest_forecast(tickets: DataFrame) -> DataFrame:
    """The weekly forecast of every past business day beside the week that followed."""
    latest = tickets.agg(F.max("sale_date")).scalar()
    past = _weeks_around(tickets).filter(F.col("day") <= F.date_sub(latest, WEEK))

    def projected(metric):
        return F.round(F.col(f"known_{metric}") * WEEK / F.col("days_known"), 0).cast("bigint")

    types = {"revenue": "decimal(20,2)", "units": "bigint", "transactions": "bigint"}
    rows = past.select("day", *[c for m in METRICS for c in (
        projected(m).alias(f"forecast_{m}"), F.col(f"actual_{m}").cast(types[m]).alias(f"actual_{m}"))])
    actual = F.col("actual_revenue").cast("double")
    error = F.abs(F.col("forecast_revenue") - F.col("actual_revenue")).cast("double")
    return rows.withColumn("revenue_error_pct", F.when(actual != 0, error / actual * 100))


def forecast_ranges(tickets: DataFrame) -> DataFrame:
    """A range for the revenue of the week after each business day that should hold four times in five.

    The weekly forecast is scaled by how its past errors were spread: by the 10% and 90%
    points of actual to forecast revenue over the weeks of the last year that were over by
    that day. The first days, with few such weeks, take a fixed spread. Later tickets have
    no influence on a day.
    """
    weeks = _weeks_around(tickets).select(
        "day", (F.col("known_revenue") * WEEK / F.col("days_known")).cast("double").alias("forecast"),
        F.col("actual_revenue").cast("double").alias("actual")).checkpoint()
    over = F.explode(F.sequence(F.lit(WEEK), F.lit(WEEK + LEARNED_DAYS - 1)))
    spread = (weeks.filter("forecast > 0").select("day", (F.col("actual") / F.col("forecast")).alias("ratio"), over.alias("later"))
              .groupBy(F.date_add("day", F.col("later")).alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), F.percentile("ratio", F.array(F.lit(0.1), F.lit(0.9))).alias("points")))
    learned = F.when(F.col("n") >= LEAST_WEEKS, F.col("points"))
    points = F.coalesce(learned, F.array(F.lit(1 - FIRST_SPREAD), F.lit(1 + FIRST_SPREAD)))
    return weeks.join(spread, "day", "left").select(
        "day", (F.col("forecast") * points[0]).alias("low_revenue"), (F.col("forecast") * points[1]).alias("high_revenue"))


def range_quality(tickets: DataFrame, ranges: DataFrame) -> DataFrame:
    """How often past weeks fell into their range, the ranges' mean width and the forecast's mean error."""
    past = backtest_forecast(tickets).join(ranges, "day")
    inside = F.col("actual_revenue").cast("double").between(F.col("low_revenue"), F.col("high_revenue"))
    return past.agg(F.avg(inside.cast("int")).alias("coverage"),
                    F.avg(F.col("high_revenue") - F.col("low_revenue")).alias("mean_width"),
                    F.avg(F.abs(F.col("forecast_revenue") - F.col("actual_revenue"))).cast("double").alias("mean_error"))


def _levels(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Average units a day of each product over every history length, and over a week.

    A product younger than the history is averaged over its own age, though never
    over less than a week.
    """
    age = F.datediff(F.lit(as_of), F.min("sale_date")) + 1

    def level(days):
        recent = F.col("sale_date") > F.lit(as_of - dt.timedelta(days=days))
        units = F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0))
        return units / F.greatest(F.lit(WEEK), F.least(F.lit(days), age))

    return sales.groupBy("product_id").agg(*[level(d).alias(f"level_{d}") for d in (WEEK, *HISTORY_DAYS)])


def _weekday_factors(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each weekday in the shop's units, 1 for an average day (closed days 0)."""
    weeks = sales.filter(F.col("sale_date") > F.lit(as_of - dt.timedelta(days=HISTORY_DAYS[1])))
    units = F.sum("quantity")
    by_day = weeks.groupBy(F.dayofweek("sale_date").alias("dow")).agg(units.alias("dow_units"))
    return by_day.select("dow", (F.col("dow_units") * WEEK / weeks.agg(units).scalar()).alias("factor"))


def _predictions(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product and coming day: the forecast of every history length and the naive one."""
    sales = distinct_sales(tickets, ("sale_date", "product_id", "quantity"), None, as_of)
    ahead = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=HORIZON_DAYS)))
    rows = (_levels(sales, as_of).withColumn("day", F.explode(ahead))
            .withColumn("dow", F.dayofweek("day")).join(_weekday_factors(sales, as_of), "dow", "left"))
    factor = F.coalesce(F.col("factor"), F.lit(0.0))
    return rows.select("product_id", "day", F.col(f"level_{WEEK}").alias("naive"),
                       *[(F.col(f"level_{d}") * factor).alias(f"history_{d}") for d in HISTORY_DAYS])


def forecast_errors(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Summed squared errors of the forecasts made on ``as_of`` over the 30 days after it.

    One row with the naive forecast (the last week's daily average) and every
    history length.
    """
    end = as_of + dt.timedelta(days=HORIZON_DAYS)
    sold = (distinct_sales(tickets, ("sale_date", "product_id", "quantity"), as_of + dt.timedelta(days=1), end)
            .groupBy("product_id", F.col("sale_date").alias("day")).agg(F.sum("quantity").alias("sold")))
    rows = _predictions(tickets, as_of).join(sold, ["product_id", "day"], "left")
    actual = F.coalesce(F.col("sold"), F.lit(0))
    names = ["naive", *[f"history_{d}" for d in HISTORY_DAYS]]
    return rows.agg(*[F.sum(F.pow(F.col(n) - actual, F.lit(2))).alias(n) for n in names])


def product_demand_forecast(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected units of each product on each of the 30 days after ``as_of``.

    A product's average day is scaled by the weekday. How much history the average
    takes is learned: it is the length that did best on the last 30 days known on
    ``as_of``, when forecast from the days before them. Sales after ``as_of`` have no part in it.
    """
    known = tickets.filter(F.col("sale_date") <= F.lit(as_of))
    errors = forecast_errors(known, as_of - dt.timedelta(days=HORIZON_DAYS)).first().asDict()
    tried = [d for d in HISTORY_DAYS if errors[f"history_{d}"] is not None]
    best = min(tried, key=lambda d: errors[f"history_{d}"], default=HISTORY_DAYS[1])
    return _predictions(known, as_of).select("product_id", "day",
                                             F.col(f"history_{best}").alias("predicted_units"))


# DuckDB statement of the backtest, used as an independent check.
BACKTEST_FORECAST_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, quantity, total FROM tickets),
d AS (SELECT sale_date AS day, sum(total) AS r, sum(quantity) AS u, count(*) AS n FROM s GROUP BY sale_date),
w AS (SELECT b.day, count(*) FILTER (WHERE o.day <= b.day) AS days,
             sum(o.r) FILTER (WHERE o.day <= b.day) AS kr, sum(o.u) FILTER (WHERE o.day <= b.day) AS ku,
             sum(o.n) FILTER (WHERE o.day <= b.day) AS kn,
             coalesce(sum(o.r) FILTER (WHERE o.day > b.day), 0) AS ar,
             coalesce(sum(o.u) FILTER (WHERE o.day > b.day), 0) AS au,
             coalesce(sum(o.n) FILTER (WHERE o.day > b.day), 0) AS an
      FROM d b JOIN d o ON o.day BETWEEN b.day - 6 AND b.day + 7
      WHERE b.day <= (SELECT max(day) FROM d) - 7 GROUP BY b.day)
SELECT day, round(kr * 7 / days)::BIGINT AS forecast_revenue, ar AS actual_revenue,
       round(ku * 7 / days)::BIGINT AS forecast_units, au::BIGINT AS actual_units,
       round(kn * 7 / days)::BIGINT AS forecast_transactions, an::BIGINT AS actual_transactions,
       CASE WHEN ar <> 0 THEN abs(round(kr * 7 / days) - ar)::DOUBLE / ar::DOUBLE * 100 END AS revenue_error_pct
FROM w
"""

"""Reports over periods of days: trend lines, hours, the dashboard, weeks,
months and forecasts.

Per-day figures come from the day x product summary of the window's distinct
sales; "best day" style answers are single global aggregations with
``max_by``/``min_by`` over a (value, tie-breaker) struct, so they need no sort
and no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import labels as L
from daybook.functions.money import ratio
from daybook.functions.time import (
    check_report_period, clock_text, hour_label, month_bounds, seconds_of_day, weekday_name, weekday_number, short_date,
)
from daybook.operators.rollup import day_product_rollup, day_totals
from daybook.operators.sales import distinct_sales

DAY_COLUMNS = ("sale_date", "product_id", "quantity", "total")


def day_figures(tickets: DataFrame, start: dt.date | None, end: dt.date | None,
                distinct_products: bool = False) -> DataFrame:
    """Per day with sales in [start, end]: transactions, units, revenue.

    With ``distinct_products`` the figures go through the day x product summary
    (the number of a day's rows is its distinct products); without it the
    distinct sales are aggregated by day directly, one shuffle fewer.
    """
    sales = distinct_sales(tickets, DAY_COLUMNS, start, end)
    if distinct_products:
        return day_totals(day_product_rollup(sales))
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"))


def daily_trend(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Days with sales in as_of - 6 .. as_of (no gap filling)."""
    return (day_figures(tickets, as_of - dt.timedelta(days=6), as_of)
            .select("sale_date", "transactions", "units", "revenue").orderBy("sale_date"))


def recent_trend(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Days with sales from as_of - 13 onward (no upper bound)."""
    return (day_figures(tickets, as_of - dt.timedelta(days=13), None)
            .select("sale_date", "transactions", "units", "revenue",
                    ratio("revenue", "transactions").alias("avg_ticket"))
            .orderBy("sale_date"))


def period_label(hour) -> "F.Column":
    return (F.when(hour.between(6, 8), F.lit(L.PERIOD_EARLY_MORNING))
            .when(hour.between(9, 10), F.lit(L.PERIOD_MID_MORNING))
            .when(hour.between(11, 12), F.lit(L.PERIOD_BEFORE_CLOSE))
            .otherwise(F.lit(L.PERIOD_OFF_HOURS)))


def hour_figures(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Per hour of sale_ts over sale_date >= as_of - 7 (no upper bound)."""
    sales = distinct_sales(tickets, ("product_id", "quantity", "total", "sale_ts"),
                           as_of - dt.timedelta(days=7), None)
    by_hour_product = (sales.withColumn("hour", F.hour("sale_ts"))
                       .groupBy("hour", "product_id").agg(
                           F.count(F.lit(1)).alias("transactions"),
                           F.sum("quantity").alias("units"),
                           F.sum("total").alias("revenue")))
    return by_hour_product.groupBy("hour").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("distinct_products"))


def hourly_profile(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales by hour of day over the last eight days, with its opening-hours period."""
    hours = hour_figures(tickets, as_of)
    return hours.select(
        F.col("hour").cast("int").alias("hour"), hour_label("hour").alias("hour_label"),
        "transactions", "units", "revenue", ratio("revenue", "transactions").alias("avg_ticket"),
        "distinct_products", period_label(F.col("hour")).alias("period")).orderBy("hour")


def peak_hours(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Every hour whose transactions equal the maximum of the window."""
    hours = hour_figures(tickets, as_of)
    top = hours.agg(F.max("transactions").alias("transactions"))
    return (hours.join(top, "transactions")
            .select(F.col("hour").cast("int").alias("hour"), hour_label("hour").alias("hour_label"),
                    "transactions", "revenue").orderBy("hour"))


def dashboard_kpis(tickets: DataFrame, expenses: DataFrame, as_of: dt.date) -> DataFrame:
    """Today's and yesterday's figures in one row.

    One scan of the two days of sales and one of expenses, tagged and unioned,
    reduced by a single global aggregation with conditional sums.
    """
    yesterday = as_of - dt.timedelta(days=1)
    sales = distinct_sales(tickets, ("sale_date", "product_id", "quantity", "total", "sale_ts"),
                           yesterday, as_of)
    spend = expenses.filter((F.col("expense_date") >= F.lit(yesterday)) &
                            (F.col("expense_date") <= F.lit(as_of)) &
                            (F.col("active") == F.lit(True)))
    rows = sales.select(
        (F.col("sale_date") == F.lit(as_of)).alias("today"), F.lit(True).alias("is_sale"),
        "product_id", "quantity", "total", seconds_of_day("sale_ts").alias("tod"),
        F.lit(None).cast("decimal(10,2)").alias("amount")).unionByName(
        spend.select(
            (F.col("expense_date") == F.lit(as_of)).alias("today"), F.lit(False).alias("is_sale"),
            F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("int").alias("quantity"),
            F.lit(None).cast("decimal(10,2)").alias("total"), F.lit(None).cast("int").alias("tod"),
            "amount"))

    def on(day_flag, col):
        return F.when(F.col("today") == F.lit(day_flag), col)

    zero20 = F.lit(0).cast("decimal(20,2)")
    agg = rows.agg(
        F.count(on(True, F.col("total"))).alias("today_transactions"),
        F.coalesce(F.sum(on(True, F.col("quantity"))), F.lit(0)).cast("bigint").alias("today_units"),
        F.coalesce(F.sum(on(True, F.col("total"))), zero20).cast("decimal(20,2)").alias("today_revenue"),
        F.count_distinct(on(True, F.col("product_id"))).alias("today_distinct_products"),
        F.min(on(True, F.col("tod"))).alias("first_tod"),
        F.max(on(True, F.col("tod"))).alias("last_tod"),
        F.coalesce(F.sum(on(True, F.col("amount"))), zero20).cast("decimal(20,2)").alias("today_expenses"),
        F.count(on(False, F.col("total"))).alias("yesterday_transactions"),
        F.coalesce(F.sum(on(False, F.col("quantity"))), F.lit(0)).cast("bigint").alias("yesterday_units"),
        F.coalesce(F.sum(on(False, F.col("total"))), zero20).cast("decimal(20,2)").alias("yesterday_revenue"),
        F.coalesce(F.sum(on(False, F.col("amount"))), zero20).cast("decimal(20,2)")
        .alias("yesterday_expenses"))
    return agg.select(
        "today_transactions", "today_units", "today_revenue", "today_distinct_products",
        ratio("today_revenue", "today_transactions").alias("today_avg_ticket"),
        clock_text("first_tod").alias("first_sale_time"),
        clock_text("last_tod").alias("last_sale_time"),
        "today_expenses",
        (F.col("today_revenue") - F.col("today_expenses")).alias("today_net"),
        "yesterday_transactions", "yesterday_units", "yesterday_revenue", "yesterday_expenses",
        (F.col("yesterday_revenue") - F.col("yesterday_expenses")).alias("yesterday_net"))


def weekly_by_day(tickets: DataFrame, end_date: dt.date) -> DataFrame:
    """Each day with sales in end_date - 6 .. end_date with weekday and short date."""
    days = day_figures(tickets, end_date - dt.timedelta(days=6), end_date, distinct_products=True)
    return days.select(
        "sale_date", weekday_number("sale_date").alias("dow"), weekday_name("sale_date").alias("day_name"),
        short_date("sale_date").alias("short_date"), "transactions", "units", "revenue",
        ratio("revenue", "transactions").alias("avg_ticket"), "distinct_products").orderBy("sale_date")


def _best_worst(days: DataFrame) -> DataFrame:
    """days_operated, best day (highest revenue) and worst day (lowest), earliest on ties."""
    neg_day = -F.unix_date("sale_date")
    zero20 = F.lit(0).cast("decimal(20,2)")
    return days.agg(
        F.count(F.lit(1)).alias("days_operated"),
        F.max_by("sale_date", F.struct(F.col("revenue"), neg_day)).alias("best_day"),
        F.coalesce(F.max("revenue"), zero20).alias("best_revenue"),
        F.min_by("sale_date", F.struct(F.col("revenue"), F.col("sale_date"))).alias("worst_day"),
        F.coalesce(F.min("revenue"), zero20).alias("worst_revenue"))


def week_summary(tickets: DataFrame, end_date: dt.date) -> DataFrame:
    """Days operated and best and worst day of end_date - 6 .. end_date."""
    days = day_figures(tickets, end_date - dt.timedelta(days=6), end_date)
    return _best_worst(days)


def monthly_by_day(tickets: DataFrame, year: int, month: int, min_year: int = 1,
                   max_year: int = 9999) -> DataFrame:
    """Each day with sales of a calendar month (invalid month or year raise)."""
    check_report_period(year, month, min_year, max_year)
    first, last = month_bounds(year, month)
    days = day_figures(tickets, first, last)
    return days.select(
        "sale_date", F.dayofmonth("sale_date").alias("day_number"),
        weekday_name("sale_date").alias("day_name"), "transactions", "units", "revenue",
        ratio("revenue", "transactions").alias("avg_ticket")).orderBy("sale_date")


def month_summary(tickets: DataFrame, year: int, month: int, min_year: int = 1,
                  max_year: int = 9999) -> DataFrame:
    """Days operated, day of most revenue and day of most transactions of a month."""
    check_report_period(year, month, min_year, max_year)
    first, last = month_bounds(year, month)
    days = day_figures(tickets, first, last)
    neg_day = -F.unix_date("sale_date")
    return days.agg(
        F.count(F.lit(1)).alias("days_operated"),
        F.max_by("sale_date", F.struct(F.col("revenue"), neg_day)).alias("best_revenue_day"),
        F.coalesce(F.max("revenue"), F.lit(0).cast("decimal(20,2)")).alias("best_revenue"),
        F.max_by("sale_date", F.struct(F.col("transactions"), neg_day)).alias("busiest_day"),
        F.coalesce(F.max("transactions"), F.lit(0)).cast("bigint").alias("busiest_transactions"))


def _recent_days(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    return day_figures(tickets, as_of - dt.timedelta(days=6), as_of)


def _daily_sums(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: the window's days with sales and their summed figures (exact decimals)."""
    days = _recent_days(tickets, as_of)
    return days.agg(
        F.count(F.lit(1)).alias("days_analysed"),
        F.sum("revenue").cast("decimal(38,10)").alias("sum_revenue"),
        F.sum("units").cast("decimal(38,10)").alias("sum_units"),
        F.sum("transactions").cast("decimal(38,10)").alias("sum_transactions"))


def _avg(column: str):
    """Exact average over the days analysed, 0 without days (decimal)."""
    return F.when(F.col("days_analysed") == 0, F.lit(0).cast("decimal(38,10)")).otherwise(
        F.col(column) / F.col("days_analysed"))


def daily_averages(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Average revenue, units and transactions per day with sales in as_of - 6 .. as_of."""
    sums = _daily_sums(tickets, as_of)
    def as_double(column):
        return F.when(F.col("days_analysed") == 0, F.lit(0.0)).otherwise(
            F.col(column).cast("double") / F.col("days_analysed"))

    return sums.select(
        as_double("sum_revenue").alias("avg_daily_revenue"),
        as_double("sum_units").alias("avg_daily_units"),
        as_double("sum_transactions").alias("avg_daily_transactions"),
        "days_analysed")


def forecast(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Naive next-week (x7) and next-month (x30) projections of the daily averages."""
    sums = _daily_sums(tickets, as_of)
    out = []
    for horizon, days in (("week", 7), ("month", 30)):
        for metric in ("revenue", "units", "transactions"):
            out.append(F.round(_avg(f"sum_{metric}") * days, 0).cast("bigint")
                       .alias(f"{horizon}_{metric}"))
    return sums.select(*out)


def _peso_text(amount) -> "F.Column":
    """Whole pesos with '.' as thousands separator, e.g. 1.234.567."""
    return F.translate(F.format_number(amount.cast("double"), 0), ",", ".")


def forecast_recommendation(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """One advice line from the recent daily averages."""
    sums = _daily_sums(tickets, as_of)
    avg_rev = F.round(_avg("sum_revenue"), 0).cast("bigint")
    kind = (F.when(F.col("days_analysed") == 0, F.lit("info"))
            .when(_avg("sum_revenue") < L.DAILY_REVENUE_TARGET, F.lit("warning"))
            .otherwise(F.lit("success")))
    message = (F.when(F.col("days_analysed") == 0,
                      F.lit("Aún no hay ventas recientes para proyectar."))
               .when(_avg("sum_revenue") < L.DAILY_REVENUE_TARGET,
                     F.concat(F.lit("Ingreso diario promedio de $"), _peso_text(avg_rev),
                              F.lit(", por debajo de la meta de $"),
                              _peso_text(F.lit(L.DAILY_REVENUE_TARGET)),
                              F.lit(": considere promociones.")))
               .otherwise(F.concat(F.lit("Tendencia saludable: ingreso diario promedio de $"),
                                   _peso_text(avg_rev), F.lit("."))))
    return sums.select(kind.alias("kind"), avg_rev.alias("avg_daily_revenue"),
                       message.alias("message"))


def weekday_profile(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Average per-day revenue and units by weekday over sale_date >= as_of - 13."""
    days = day_figures(tickets, as_of - dt.timedelta(days=13), None)
    return (days.groupBy(weekday_number("sale_date").alias("dow")).agg(
        F.first(weekday_name("sale_date")).alias("day_name"),
        (F.sum("revenue").cast("double") / F.count(F.lit(1))).alias("avg_revenue"),
        (F.sum("units").cast("double") / F.count(F.lit(1))).alias("avg_units"),
        F.count(F.lit(1)).alias("days_analysed")).orderBy("dow"))


# DuckDB statements of what the reports return, used as independent checks.
_DAYS = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total FROM tickets WHERE {where}),
d AS (SELECT sale_date, count(*)::BIGINT AS transactions, sum(quantity)::BIGINT AS units, sum(total) AS revenue,
             count(DISTINCT product_id)::BIGINT AS distinct_products FROM s GROUP BY sale_date)
"""

DAILY_TREND_SQL = _DAYS.replace("{where}", "sale_date BETWEEN {as_of} - 6 AND {as_of}") + \
    "SELECT sale_date, transactions, units, revenue FROM d"

RECENT_TREND_SQL = _DAYS.replace("{where}", "sale_date >= {as_of} - 13") + \
    "SELECT sale_date, transactions, units, revenue, revenue::DOUBLE / transactions AS avg_ticket FROM d"

_HOURS = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, total, sale_ts FROM tickets WHERE sale_date >= {as_of} - 7),
h AS (SELECT hour(sale_ts)::INTEGER AS hour, count(*)::BIGINT AS transactions, sum(quantity)::BIGINT AS units,
             sum(total) AS revenue, count(DISTINCT product_id)::BIGINT AS distinct_products
      FROM s GROUP BY hour(sale_ts))
"""

HOURLY_PROFILE_SQL = _HOURS + """
SELECT hour, strftime(make_timestamp(2000, 1, 1, hour, 0, 0), '%I:%M %p') AS hour_label, transactions, units,
       revenue, revenue::DOUBLE / transactions AS avg_ticket, distinct_products,
       CASE WHEN hour BETWEEN 6 AND 8 THEN 'Mañana Temprano' WHEN hour BETWEEN 9 AND 10 THEN 'Media Mañana'
            WHEN hour BETWEEN 11 AND 12 THEN 'Antes de Cierre' ELSE 'Fuera de Horario' END AS period
FROM h
"""

PEAK_HOURS_SQL = _HOURS + """
SELECT hour, strftime(make_timestamp(2000, 1, 1, hour, 0, 0), '%I:%M %p') AS hour_label, transactions, revenue
FROM h WHERE transactions = (SELECT max(transactions) FROM h)
"""

DASHBOARD_KPIS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total, sale_ts FROM tickets
           WHERE sale_date BETWEEN {as_of} - 1 AND {as_of}),
e AS (SELECT expense_date, amount FROM expenses WHERE active AND expense_date BETWEEN {as_of} - 1 AND {as_of}),
st AS (SELECT count(*) FILTER (WHERE sale_date = {as_of})::BIGINT AS tt,
              coalesce(sum(quantity) FILTER (WHERE sale_date = {as_of}), 0)::BIGINT AS tu,
              coalesce(sum(total) FILTER (WHERE sale_date = {as_of}), 0) AS tr,
              count(DISTINCT product_id) FILTER (WHERE sale_date = {as_of})::BIGINT AS tp,
              coalesce(avg(total) FILTER (WHERE sale_date = {as_of}), 0)::DOUBLE AS ta,
              min(strftime(sale_ts, '%H:%M:%S')) FILTER (WHERE sale_date = {as_of}) AS f,
              max(strftime(sale_ts, '%H:%M:%S')) FILTER (WHERE sale_date = {as_of}) AS l,
              count(*) FILTER (WHERE sale_date = {as_of} - 1)::BIGINT AS yt,
              coalesce(sum(quantity) FILTER (WHERE sale_date = {as_of} - 1), 0)::BIGINT AS yu,
              coalesce(sum(total) FILTER (WHERE sale_date = {as_of} - 1), 0) AS yr FROM s),
et AS (SELECT coalesce(sum(amount) FILTER (WHERE expense_date = {as_of}), 0) AS te,
              coalesce(sum(amount) FILTER (WHERE expense_date = {as_of} - 1), 0) AS ye FROM e)
SELECT tt AS today_transactions, tu AS today_units, tr AS today_revenue, tp AS today_distinct_products,
       ta AS today_avg_ticket, f AS first_sale_time, l AS last_sale_time, te AS today_expenses,
       tr - te AS today_net, yt AS yesterday_transactions, yu AS yesterday_units, yr AS yesterday_revenue,
       ye AS yesterday_expenses, yr - ye AS yesterday_net
FROM st, et
"""

WEEKLY_BY_DAY_SQL = _DAYS.replace("{where}", "sale_date BETWEEN {as_of} - 6 AND {as_of}") + """
SELECT sale_date, dayofweek(sale_date)::INTEGER AS dow, dayname(sale_date) AS day_name,
       strftime(sale_date, '%d/%m') AS short_date, transactions, units, revenue,
       revenue::DOUBLE / transactions AS avg_ticket, distinct_products FROM d
"""

WEEK_SUMMARY_SQL = _DAYS.replace("{where}", "sale_date BETWEEN {as_of} - 6 AND {as_of}") + """
SELECT count(*)::BIGINT AS days_operated,
       (SELECT sale_date FROM d ORDER BY revenue DESC, sale_date LIMIT 1) AS best_day,
       coalesce(max(revenue), 0) AS best_revenue,
       (SELECT sale_date FROM d ORDER BY revenue, sale_date LIMIT 1) AS worst_day,
       coalesce(min(revenue), 0) AS worst_revenue
FROM d
"""

_MONTH_WHERE = ("sale_date >= date_trunc('month', {as_of})::DATE AND "
                "sale_date < (date_trunc('month', {as_of}) + INTERVAL 1 MONTH)::DATE")

MONTHLY_BY_DAY_SQL = _DAYS.replace("{where}", _MONTH_WHERE) + """
SELECT sale_date, day(sale_date)::INTEGER AS day_number, dayname(sale_date) AS day_name, transactions, units,
       revenue, revenue::DOUBLE / transactions AS avg_ticket FROM d
"""

MONTH_SUMMARY_SQL = _DAYS.replace("{where}", _MONTH_WHERE) + """
SELECT count(*)::BIGINT AS days_operated,
       (SELECT sale_date FROM d ORDER BY revenue DESC, sale_date LIMIT 1) AS best_revenue_day,
       coalesce(max(revenue), 0) AS best_revenue,
       (SELECT sale_date FROM d ORDER BY transactions DESC, sale_date LIMIT 1) AS busiest_day,
       coalesce(max(transactions), 0)::BIGINT AS busiest_transactions
FROM d
"""

DAILY_AVERAGES_SQL = _DAYS.replace("{where}", "sale_date BETWEEN {as_of} - 6 AND {as_of}") + """
SELECT coalesce(avg(revenue), 0)::DOUBLE AS avg_daily_revenue, coalesce(avg(units), 0)::DOUBLE AS avg_daily_units,
       coalesce(avg(transactions), 0)::DOUBLE AS avg_daily_transactions, count(*)::BIGINT AS days_analysed
FROM d
"""

FORECAST_SQL = _DAYS.replace("{where}", "sale_date BETWEEN {as_of} - 6 AND {as_of}") + """,
a AS (SELECT coalesce(sum(revenue)::DECIMAL(38,10) / nullif(count(*), 0), 0) AS r,
             coalesce(sum(units)::DECIMAL(38,10) / nullif(count(*), 0), 0) AS u,
             coalesce(sum(transactions)::DECIMAL(38,10) / nullif(count(*), 0), 0) AS t FROM d)
SELECT round(r * 7)::BIGINT AS week_revenue, round(u * 7)::BIGINT AS week_units,
       round(t * 7)::BIGINT AS week_transactions, round(r * 30)::BIGINT AS month_revenue,
       round(u * 30)::BIGINT AS month_units, round(t * 30)::BIGINT AS month_transactions
FROM a
"""

FORECAST_RECOMMENDATION_SQL = _DAYS.replace("{where}", "sale_date BETWEEN {as_of} - 6 AND {as_of}") + """,
a AS (SELECT count(*) AS n, coalesce(sum(revenue)::DECIMAL(38,10) / nullif(count(*), 0), 0) AS r FROM d)
SELECT CASE WHEN n = 0 THEN 'info' WHEN r < 50000 THEN 'warning' ELSE 'success' END AS kind,
       round(r)::BIGINT AS avg_daily_revenue
FROM a
"""

WEEKDAY_PROFILE_SQL = _DAYS.replace("{where}", "sale_date >= {as_of} - 13") + """
SELECT dayofweek(sale_date)::INTEGER AS dow, any_value(dayname(sale_date)) AS day_name,
       avg(revenue)::DOUBLE AS avg_revenue, avg(units)::DOUBLE AS avg_units, count(*)::BIGINT AS days_analysed
FROM d GROUP BY dayofweek(sale_date)
"""

"""Period comparisons (month against previous month, week against previous week),
their variations, rule-based insights and recommendations, and the headline
facts of the trends view.

Both periods come from one scan of their joint date range: a single global
aggregation with conditional sums gives one row holding both periods, which is
unpivoted with ``stack``. No frame is ever joined to another here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import pct_change, ratio, trend_label
from daybook.functions.time import month_bounds, previous_month
from daybook.operators.rollup import day_product_rollup
from daybook.operators.sales import distinct_sales
from daybook.plans.periods import DAY_COLUMNS, day_figures
from daybook.plans.products import category_figures, product_classification

METRICS = ("transactions", "units", "revenue", "avg_ticket", "distinct_products")


def month_periods(as_of: dt.date, align: str = "calendar") -> dict[str, tuple[dt.date, dt.date]]:
    """The month of as_of against the month before.

    ``align='calendar'`` (default) compares the whole calendar month of as_of
    (days after it included) with the whole previous month. ``align='to_date'``
    compares the first days of the month up to as_of with the same days of the
    previous month (clipped to its length), so partial months meet partial months.
    """
    py, pm = previous_month(as_of)
    current, previous = month_bounds(as_of.year, as_of.month), month_bounds(py, pm)
    if align == "calendar":
        return {"current": current, "previous": previous}
    if align == "to_date":
        last_prev = min(previous[1], previous[0] + dt.timedelta(days=as_of.day - 1))
        return {"current": (current[0], as_of), "previous": (previous[0], last_prev)}
    raise ValueError(f"align must be 'calendar' or 'to_date', got {align!r}")


def week_periods(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """as_of - 6 .. as_of against as_of - 13 .. as_of - 7."""
    d = dt.timedelta
    return {"current": (as_of - d(days=6), as_of), "previous": (as_of - d(days=13), as_of - d(days=7))}


def _both_periods(tickets: DataFrame, periods: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """One row with every figure of both periods (prefixed ``current_`` / ``previous_``)."""
    start = min(p[0] for p in periods.values())
    end = max(p[1] for p in periods.values())
    rollup = day_product_rollup(distinct_sales(tickets, DAY_COLUMNS, start, end))
    aggs: list[Column] = []
    zero20 = F.lit(0).cast("decimal(20,2)")
    for name, (lo, hi) in periods.items():
        inside = F.col("sale_date").between(F.lit(lo), F.lit(hi))

        def on(col, _inside=inside):
            return F.when(_inside, col)

        aggs += [
            F.coalesce(F.sum(on(F.col("transactions"))), F.lit(0)).cast("bigint").alias(f"{name}_transactions"),
            F.coalesce(F.sum(on(F.col("units"))), F.lit(0)).cast("bigint").alias(f"{name}_units"),
            F.coalesce(F.sum(on(F.col("revenue"))), zero20).cast("decimal(20,2)").alias(f"{name}_revenue"),
            F.count_distinct(on(F.col("product_id"))).alias(f"{name}_distinct_products"),
            F.count_distinct(on(F.col("sale_date"))).alias(f"{name}_operating_days"),
        ]
    both = rollup.agg(*aggs)
    for name in periods:
        both = both.withColumn(f"{name}_avg_ticket",
                               ratio(f"{name}_revenue", f"{name}_transactions"))
    return both


def _period_rows(both: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    parts = []
    for name in ("current", "previous"):
        parts.append(f"'{name}'")
        parts += [f"`{name}_{c}`" for c in columns]
    expr = f"stack(2, {', '.join(parts)}) as (period, {', '.join(columns)})"
    return both.selectExpr(expr)


def compare_months(tickets: DataFrame, as_of: dt.date, align: str = "calendar") -> DataFrame:
    """Figures of as_of's calendar month against the previous month (see ``month_periods``)."""
    both = _both_periods(tickets, month_periods(as_of, align))
    return _period_rows(both, ("transactions", "units", "revenue", "avg_ticket",
                               "distinct_products", "operating_days"))


def compare_weeks(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Figures of the last seven days against the seven days before them."""
    both = _both_periods(tickets, week_periods(as_of))
    return _period_rows(both, ("transactions", "units", "revenue", "avg_ticket",
                               "distinct_products"))


def _variation_rows(both: DataFrame) -> DataFrame:
    parts = []
    for m in METRICS:
        parts += [f"'{m}'", f"CAST(`current_{m}` AS DOUBLE)", f"CAST(`previous_{m}` AS DOUBLE)"]
    long = both.selectExpr(f"stack({len(METRICS)}, {', '.join(parts)}) as (metric, current, previous)")
    pct = pct_change("current", "previous")
    return long.select(
        "metric", "current", "previous", pct.alias("pct_change"),
        F.when(F.col("metric") == "distinct_products", F.lit(None).cast("string"))
        .otherwise(trend_label(pct)).alias("trend"))


def _periods(kind: str, as_of: dt.date):
    if kind == "month":
        return month_periods(as_of)
    if kind == "week":
        return week_periods(as_of)
    raise ValueError(f"kind must be 'month' or 'week', got {kind!r}")


def variation(tickets: DataFrame, as_of: dt.date, kind: str) -> DataFrame:
    """Percentage change and trend per metric between the two periods of ``kind``."""
    return _variation_rows(_both_periods(tickets, _periods(kind, as_of)))


def month_variation(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    return variation(tickets, as_of, "month")


def week_variation(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    return variation(tickets, as_of, "week")


def _pct_row(tickets: DataFrame, as_of: dt.date, kind: str) -> DataFrame:
    """One row with the revenue (r), avg_ticket (a) and transactions (t) changes."""
    both = _both_periods(tickets, _periods(kind, as_of))
    return both.select(
        pct_change("current_revenue", "previous_revenue").alias("r"),
        pct_change("current_avg_ticket", "previous_avg_ticket").alias("a"),
        pct_change("current_transactions", "previous_transactions").alias("t"))


def comparison_insights(tickets: DataFrame, as_of: dt.date, kind: str = "month") -> DataFrame:
    """Insight codes that apply to the comparison, in rule order; 'normal' if none."""
    r, a, t = F.col("r"), F.col("a"), F.col("t")
    revenue = (F.when(r > 15, F.lit("revenue_growth"))
               .when(r < -15, F.lit("revenue_fall"))
               .when(F.abs(r) <= 5, F.lit("revenue_stable")))
    ticket = F.when(a > 10, F.lit("ticket_up")).when(a < -10, F.lit("ticket_down"))
    customers = F.when(F.round(t - r, 2) > 5, F.lit("more_customers_lower_spend"))
    codes = F.filter(F.array(revenue, ticket, customers), lambda c: c.isNotNull())
    codes = F.when(F.size(codes) == 0, F.array(F.lit("normal"))).otherwise(codes)
    return (_pct_row(tickets, as_of, kind).select(F.posexplode(codes).alias("pos", "insight"))
            .select((F.col("pos") + 1).cast("int").alias("seq"), "insight"))


def comparison_recommendations(tickets: DataFrame, as_of: dt.date, kind: str = "month") -> DataFrame:
    """Three recommendation codes from the signs of the revenue and ticket changes."""
    r, a = F.col("r"), F.col("a")
    codes = F.array(
        F.when(r < 0, F.lit("run_promotions")).otherwise(F.lit("keep_strategy")),
        F.when(a < 0, F.lit("build_combos")).otherwise(F.lit("add_premium")),
        F.lit("review_peak_hours"))
    return (_pct_row(tickets, as_of, kind).select(F.posexplode(codes).alias("pos", "recommendation"))
            .select((F.col("pos") + 1).cast("int").alias("seq"), "recommendation"))


def trend_insights(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Best category, star product and best recent day in one row.

    Each fact is the first row of a small ordered frame (categories, active
    products, recent days); the three one-row results are tagged, unioned and
    folded into one row by a global aggregation.
    """
    cats = category_figures(tickets, products, as_of - dt.timedelta(days=6))
    best_cat = (cats.orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_first()).limit(1)
                .select(F.lit("c").alias("kind"), "category", "revenue",
                        F.lit(None).cast("bigint").alias("product_id"),
                        F.lit(None).cast("bigint").alias("units"),
                        F.lit(None).cast("date").alias("sale_date")))
    classes = product_classification(tickets, products, as_of)
    star = (classes.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(1)
            .select(F.lit("p").alias("kind"), F.lit(None).cast("string").alias("category"),
                    F.lit(None).cast("decimal(20,2)").alias("revenue"), "product_id", "units",
                    F.lit(None).cast("date").alias("sale_date")))
    days = day_figures(tickets, as_of - dt.timedelta(days=13), None)
    best_day = days.agg(
        F.max_by("sale_date", F.struct(F.col("revenue"), -F.unix_date("sale_date"))).alias("sale_date"),
        F.max("revenue").alias("revenue")).select(
        F.lit("d").alias("kind"), F.lit(None).cast("string").alias("category"), "revenue",
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("bigint").alias("units"),
        "sale_date")
    rows = best_cat.unionByName(star).unionByName(best_day)

    def of(kind, col):
        return F.max(F.when(F.col("kind") == kind, F.col(col)))

    return rows.agg(
        of("c", "category").alias("best_category"),
        of("c", "revenue").alias("best_category_revenue"),
        of("p", "product_id").alias("star_product_id"),
        of("p", "units").alias("star_product_units"),
        of("d", "sale_date").alias("best_day"),
        F.coalesce(of("d", "revenue"), F.lit(0).cast("decimal(20,2)")).alias("best_day_revenue"))


# DuckDB statements of what the comparisons return, used as independent checks.
def _periods_sql(cur: str, prev: str, operating_days: bool) -> str:
    extra = ", count(DISTINCT sale_date)::BIGINT AS operating_days" if operating_days else ""
    return f"""
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total FROM tickets),
p AS (SELECT 'current' AS period, s.* FROM s WHERE {cur}
      UNION ALL SELECT 'previous', s.* FROM s WHERE {prev}),
n AS (SELECT 'current' AS period UNION ALL SELECT 'previous')
SELECT n.period, count(p.sale_id)::BIGINT AS transactions, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total), 0) AS revenue,
       coalesce(sum(total)::DOUBLE / nullif(count(p.sale_id), 0), 0) AS avg_ticket,
       count(DISTINCT product_id)::BIGINT AS distinct_products{extra}
FROM n LEFT JOIN p ON p.period = n.period GROUP BY n.period
"""


_CUR_MONTH = ("sale_date >= date_trunc('month', {as_of})::DATE AND "
              "sale_date < (date_trunc('month', {as_of}) + INTERVAL 1 MONTH)::DATE")
_PREV_MONTH = ("sale_date >= (date_trunc('month', {as_of}) - INTERVAL 1 MONTH)::DATE AND "
               "sale_date < date_trunc('month', {as_of})::DATE")
_CUR_WEEK = "sale_date BETWEEN {as_of} - 6 AND {as_of}"
_PREV_WEEK = "sale_date BETWEEN {as_of} - 13 AND {as_of} - 7"

COMPARE_MONTHS_SQL = _periods_sql(_CUR_MONTH, _PREV_MONTH, True)
COMPARE_WEEKS_SQL = _periods_sql(_CUR_WEEK, _PREV_WEEK, False)


def _variation_sql(periods_sql: str) -> str:
    return f"""
WITH c AS ({periods_sql}),
w AS (SELECT m.metric,
             CASE m.metric WHEN 'transactions' THEN cur.transactions WHEN 'units' THEN cur.units
                  WHEN 'revenue' THEN cur.revenue WHEN 'avg_ticket' THEN cur.avg_ticket
                  ELSE cur.distinct_products END::DOUBLE AS current,
             CASE m.metric WHEN 'transactions' THEN prev.transactions WHEN 'units' THEN prev.units
                  WHEN 'revenue' THEN prev.revenue WHEN 'avg_ticket' THEN prev.avg_ticket
                  ELSE prev.distinct_products END::DOUBLE AS previous
      FROM (VALUES ('transactions'), ('units'), ('revenue'), ('avg_ticket'), ('distinct_products')) m(metric),
           (SELECT * FROM c WHERE period = 'current') cur, (SELECT * FROM c WHERE period = 'previous') prev),
v AS (SELECT *, CASE WHEN previous = 0 THEN CASE WHEN current > 0 THEN 100.0 ELSE 0.0 END
                     ELSE round((current - previous) / previous * 100, 2) END AS pct_change FROM w)
SELECT metric, current, previous, pct_change,
       CASE WHEN metric = 'distinct_products' THEN NULL WHEN pct_change > 10 THEN 'Crecimiento fuerte'
            WHEN pct_change > 0 THEN 'Crecimiento moderado' WHEN pct_change = 0 THEN 'Estable'
            WHEN pct_change > -10 THEN 'Declive moderado' ELSE 'Declive fuerte' END AS trend
FROM v
"""


MONTH_VARIATION_SQL = _variation_sql(COMPARE_MONTHS_SQL)
WEEK_VARIATION_SQL = _variation_sql(COMPARE_WEEKS_SQL)


def _pct_sql(variation_sql: str) -> str:
    return f"""
WITH v AS ({variation_sql}),
x AS (SELECT max(pct_change) FILTER (WHERE metric = 'revenue') AS r,
             max(pct_change) FILTER (WHERE metric = 'avg_ticket') AS a,
             max(pct_change) FILTER (WHERE metric = 'transactions') AS t FROM v)
"""


COMPARISON_INSIGHTS_SQL = _pct_sql(MONTH_VARIATION_SQL) + """,
codes AS (SELECT list_filter([CASE WHEN r > 15 THEN 'revenue_growth' WHEN r < -15 THEN 'revenue_fall'
                                   WHEN abs(r) <= 5 THEN 'revenue_stable' END,
                              CASE WHEN a > 10 THEN 'ticket_up' WHEN a < -10 THEN 'ticket_down' END,
                              CASE WHEN round(t - r, 2) > 5 THEN 'more_customers_lower_spend' END], lambda c: c IS NOT NULL) AS l
          FROM x),
f AS (SELECT CASE WHEN len(l) = 0 THEN ['normal'] ELSE l END AS l FROM codes)
SELECT generate_subscripts(l, 1)::INTEGER AS seq, unnest(l) AS insight FROM f
"""

COMPARISON_RECOMMENDATIONS_SQL = _pct_sql(MONTH_VARIATION_SQL) + """
SELECT 1 AS seq, CASE WHEN r < 0 THEN 'run_promotions' ELSE 'keep_strategy' END AS recommendation FROM x
UNION ALL SELECT 2, CASE WHEN a < 0 THEN 'build_combos' ELSE 'add_premium' END FROM x
UNION ALL SELECT 3, 'review_peak_hours'
"""

TREND_INSIGHTS_SQL = """
WITH s7 AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets WHERE sale_date >= {as_of} - 6),
f AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum(total) AS r FROM s7 GROUP BY product_id),
pa AS (SELECT p.product_id, p.category, coalesce(f.u, 0) AS u, coalesce(f.r, 0) AS r
       FROM products p LEFT JOIN f ON f.product_id = p.product_id WHERE p.active),
cat AS (SELECT category, sum(r) AS r FROM pa GROUP BY category ORDER BY r DESC, category ASC NULLS FIRST LIMIT 1),
star AS (SELECT product_id, u FROM pa ORDER BY u DESC, product_id LIMIT 1),
s14 AS (SELECT DISTINCT sale_id, sale_date, total FROM tickets WHERE sale_date >= {as_of} - 13),
d AS (SELECT sale_date, sum(total) AS r FROM s14 GROUP BY sale_date ORDER BY r DESC, sale_date LIMIT 1)
SELECT (SELECT category FROM cat) AS best_category, (SELECT r FROM cat) AS best_category_revenue,
       (SELECT product_id FROM star) AS star_product_id, (SELECT u FROM star)::BIGINT AS star_product_units,
       (SELECT sale_date FROM d) AS best_day, coalesce((SELECT r FROM d), 0) AS best_day_revenue
"""

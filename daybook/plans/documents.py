"""Published report documents: one JSON document per report view.

Every section is one of the reports of this package, already bounded by
construction (a top-k list, the days of a week or month, a one-row summary); of
the catalog, a document names the best sellers and adds up the rest by class. Each section is rendered to JSON with ``to_json`` in its
own small aggregation; the sections are then tagged, unioned and folded into
a single row by one global aggregation, so no frame is joined to another and
nothing unbounded is ever gathered into one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.labels import MONTH_NAMES_ES
from daybook.plans import comparison, periods, products, sections

#: Entries of a section that could otherwise list the whole catalog. All rows are in the reports.
LISTED = 100


def one(df: DataFrame, name: str) -> DataFrame:
    """A one-row frame rendered as a JSON object section."""
    return df.select(F.lit(name).alias("part"), F.to_json(F.struct(*df.columns)).alias("json"))


def many(df: DataFrame, name: str, order: list) -> DataFrame:
    """A bounded frame rendered as a JSON array section, ordered by ``order``.

    ``order`` holds column names or expressions over ``df``; rows are collected
    as (sort keys, row) structs, sorted with ``sort_array`` and the keys dropped.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)],
                     F.struct(*df.columns).alias("row"))
    arr = df.agg(F.sort_array(F.collect_list(keyed)).alias("a"))
    return arr.select(F.lit(name).alias("part"),
                      F.to_json(F.transform("a", lambda e: e["row"])).alias("json"))


def best(df: DataFrame, name: str, order: list) -> DataFrame:
    """The first ``LISTED`` rows of a frame of any size as a JSON array section."""
    return many(df.orderBy(*order).limit(LISTED), name, order)


def details(parts: dict[str, DataFrame]) -> list[DataFrame]:
    """Detail sections of a report as JSON arrays, highest revenue first."""
    return [best(rows, name, [-F.col("revenue"), "item"]) for name, rows in parts.items()]


def assemble(report: str, as_of: dt.date, sections: list[DataFrame], names: list[str]) -> DataFrame:
    """Fold the sections into one row: report, as_of, document (JSON text)."""
    union = sections[0]
    for s in sections[1:]:
        union = union.unionByName(s)
    folded = union.agg(*[F.max(F.when(F.col("part") == n, F.col("json"))).alias(n) for n in names])
    pieces = [F.lit('{"report":"%s","as_of":"%s"' % (report, as_of.isoformat()))]
    for n in names:
        pieces += [F.lit(f',"{n}":'), F.coalesce(F.col(n), F.lit("null"))]
    pieces.append(F.lit("}"))
    return folded.select(F.lit(report).alias("report"), F.lit(as_of).alias("as_of"),
                         F.concat(*pieces).alias("document"))


def dashboard_document(tickets: DataFrame, expenses: DataFrame, products_df: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Today and yesterday figures, top products of the month, seven-day trend."""
    kpis = periods.dashboard_kpis(tickets, expenses, as_of)
    today = kpis.select(*[F.col(c).alias(c[len("today_"):]) for c in kpis.columns if c.startswith("today_")],
                        "first_sale_time", "last_sale_time")
    yesterday = kpis.select(*[F.col(c).alias(c[len("yesterday_"):])
                              for c in kpis.columns if c.startswith("yesterday_")])
    top = products.top_products_month(tickets, products_df, as_of)
    trend = periods.daily_trend(tickets, as_of)
    names = ["today", "yesterday", "top_products_month", "trend"]
    return assemble("dashboard", as_of, [
        one(today, "today"), one(yesterday, "yesterday"),
        many(top, "top_products_month", ["rank"]), many(trend, "trend", ["sale_date"])], names)


def weekly_report_document(tickets: DataFrame, products_df: DataFrame, end_date: dt.date) -> DataFrame:
    """Days of the week ending on end_date, top products, best and worst day,
    busiest hours and the week before."""
    days = periods.weekly_by_day(tickets, end_date)
    top = products.weekly_top_products(tickets, products_df, end_date)
    summary = periods.week_summary(tickets, end_date)
    extra = sections.weekly_sections(tickets, end_date)
    return assemble("weekly", end_date, [
        many(days, "days", ["sale_date"]), many(top, "top_products", ["rank"]),
        one(summary, "summary"), *details(extra)], ["days", "top_products", "summary", *extra])


def monthly_report_document(tickets: DataFrame, products_df: DataFrame, year: int,
                            month: int) -> DataFrame:
    """Days of a calendar month, its Spanish name and summary, top products,
    categories and the month before."""
    first = dt.date(year, month, 1)
    days = periods.monthly_by_day(tickets, year, month)
    summary = periods.month_summary(tickets, year, month).withColumn(
        "month_name", F.lit(f"{MONTH_NAMES_ES[month - 1]} de {year}"))
    extra = sections.monthly_sections(tickets, products_df, year, month)
    return assemble("monthly", first, [many(days, "days", ["sale_date"]), one(summary, "summary"),
                                       *details(extra)], ["days", "summary", *extra])


def forecast_document(tickets: DataFrame, products_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily averages, week and month projections, weekday profile, advice and
    the projection of each product."""
    extra = sections.forecast_sections(tickets, products_df, as_of)
    names = ["daily_averages", "projection", "weekday_profile", "recommendation", *extra]
    return assemble("forecast", as_of, [
        one(periods.daily_averages(tickets, as_of), "daily_averages"),
        one(periods.forecast(tickets, as_of), "projection"),
        many(periods.weekday_profile(tickets, as_of), "weekday_profile", ["dow"]),
        one(periods.forecast_recommendation(tickets, as_of), "recommendation"), *details(extra)], names)


def trends_document(tickets: DataFrame, products_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Recent days, categories, the size of each product class and its best sellers, the
    headline insights, busiest hours and weekday patterns."""
    cats = products.category_trend(tickets, products_df, as_of)
    classes = products.product_classification(tickets, products_df, as_of)
    extra = sections.trends_sections(tickets, as_of)
    sizes = classes.groupBy("classification").agg(F.count(F.lit(1)).alias("products"), F.sum("units").alias("units"),
                                                  F.sum("revenue").alias("revenue"))
    names = ["recent_days", "categories", "class_sizes", "product_classes", "insights", *extra]
    return assemble("trends", as_of, [
        many(periods.recent_trend(tickets, as_of), "recent_days", ["sale_date"]),
        many(cats, "categories", [-F.col("revenue"), F.col("category")]),
        many(sizes, "class_sizes", [-F.col("units"), "classification"]),
        best(classes, "product_classes", [-F.col("units"), F.col("product_id")]),
        one(comparison.trend_insights(tickets, products_df, as_of), "insights"), *details(extra)], names)


def comparison_document(tickets: DataFrame, as_of: dt.date, kind: str = "month") -> DataFrame:
    """Both periods, the variations with trends, insights and recommendations."""
    both = comparison.compare_months(tickets, as_of) if kind == "month" else \
        comparison.compare_weeks(tickets, as_of)
    names = ["periods", "variations", "insights", "recommendations"]
    return assemble(f"comparison_{kind}", as_of, [
        many(both, "periods", ["period"]),
        many(comparison.variation(tickets, as_of, kind), "variations", ["metric"]),
        many(comparison.comparison_insights(tickets, as_of, kind), "insights", ["seq"]),
        many(comparison.comparison_recommendations(tickets, as_of, kind), "recommendations", ["seq"])],
        names)

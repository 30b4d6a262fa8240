"""Detail sections of the weekly, monthly, forecast and trends reports.

All sections share one row shape (item, transactions, units, revenue,
avg_ticket), so the report documents render them alike and one table can hold
them all. ``item`` is what a row is about: an hour, a product id, a category, a
weekday, or 'total' for a whole period.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import ratio
from daybook.functions.time import month_bounds, previous_month
from daybook.operators.sales import distinct_sales, sale_figures, zero_filled
from daybook.plans import periods, products

SECTION_COLUMNS = ("item", "transactions", "units", "revenue", "avg_ticket")


def _section(rows: DataFrame, item) -> DataFrame:
    return rows.select(
        item.cast("string").alias("item"), F.col("transactions").cast("bigint").alias("transactions"),
        F.col("units").cast("double").alias("units"), F.col("revenue").cast("double").alias("revenue"),
        ratio("revenue", "transactions").cast("double").alias("avg_ticket"))


def _averages(rows: DataFrame, item: str, units: str, revenue: str) -> DataFrame:
    """A section of projected or average figures, which have no transactions."""
    return rows.select(
        F.col(item).cast("string").alias("item"), F.lit(None).cast("bigint").alias("transactions"),
        F.col(units).cast("double").alias("units"), F.col(revenue).cast("double").alias("revenue"),
        F.lit(None).cast("double").alias("avg_ticket"))


def period_total(tickets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row 'total' for the sales of start .. end, zeros when there are none."""
    sales = distinct_sales(tickets, ("quantity", "total"), start, end)
    return _section(zero_filled(sales.agg(*sale_figures())), F.lit("total"))


def busiest_hours(tickets: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """The hours of sale_ts with most transactions from start to end, ties included."""
    hours = (distinct_sales(tickets, ("sale_ts", "quantity", "total"), start, end)
             .groupBy(F.hour("sale_ts").alias("hour")).agg(*sale_figures()))
    top = hours.agg(F.max("transactions").alias("transactions"))
    return _section(hours.join(top, "transactions"), F.col("hour"))


def weekly_sections(tickets: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Busiest hours of the week that ends on ``as_of``, and the week before it."""
    back = lambda days: as_of - dt.timedelta(days=days)
    return {"peak_hours": busiest_hours(tickets, back(6), as_of),
            "previous_week": period_total(tickets, back(13), back(7))}


def monthly_sections(tickets: DataFrame, products_df: DataFrame, year: int,
                     month: int) -> dict[str, DataFrame]:
    """Top products and categories of a calendar month, and the month before it."""
    start, end = month_bounds(year, month)
    top = products.top_products_month(tickets, products_df, start, end=end)
    categories = products.category_figures(tickets, products_df, start, end)
    return {"top_products": _section(top, F.col("product_id")),
            "categories": _section(categories, F.col("category")),
            "previous_month": period_total(tickets, *month_bounds(*previous_month(start)))}


def forecast_sections(tickets: DataFrame, products_df: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Next week's projection of each product."""
    rows = products.per_product_forecast(tickets, products_df, as_of)
    return {"products": _averages(rows, "product_id", "week_units", "week_revenue")}


def trends_sections(tickets: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Busiest hours of the last eight days and later, and the average weekdays."""
    weekdays = periods.weekday_profile(tickets, as_of)
    return {"peak_hours": busiest_hours(tickets, as_of - dt.timedelta(days=7)),
            "weekday_patterns": _averages(weekdays, "day_name", "avg_units", "avg_revenue")}


def report_sections(tickets: DataFrame, products_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Every detail section as of a date: one row per (report, section, item)."""
    reports = {"weekly": weekly_sections(tickets, as_of),
               "monthly": monthly_sections(tickets, products_df, as_of.year, as_of.month),
               "forecast": forecast_sections(tickets, products_df, as_of),
               "trends": trends_sections(tickets, as_of)}
    tagged = [rows.select(F.lit(report).alias("report"), F.lit(section).alias("section"), *SECTION_COLUMNS)
              for report, sections in reports.items() for section, rows in sections.items()]
    return reduce(DataFrame.unionByName, tagged)

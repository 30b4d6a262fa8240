"""Runnable jobs: one function per named query, each taking (spark, data_dir).

``data_dir`` holds the shop's tables as ``<name>.parquet``. Parameters that the
reports take (the report date, a day, a month) default to the latest business
day found in the tickets, i.e. "today" for a shop whose data ends there; call the
functions in ``daybook.plans`` directly to pass other values.

Jobs that write tables (clean loads, change sets, published ledgers, streams)
write under a new folder inside the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.rollup import ROLLUP_SALE_COLUMNS, day_product_rollup
from daybook.operators.sales import distinct_sales
from daybook.plans import (
    catalog_merge, changes, comparison, daily, day_summaries, documents, drivers, forecasts, intake, periods,
    products, quality, rollups, rushes, sections, settlement, statements,
)
from daybook.session import ensure_checkpoint_dir, new_work_dir
from daybook.sources import Tables, read_table, table_path
from daybook.sources.sinks import write_document, write_partitioned
from daybook.sources.schemas import EXPENSES, TICKETS


def latest_business_day(tables: Tables) -> dt.date:
    """The latest sale_date in the tickets."""
    row = tables.tickets.agg(F.max("sale_date").alias("d")).collect()[0]
    if row["d"] is None:
        raise ValueError("tickets hold no sales; pass an explicit report date")
    return row["d"]


def _open(spark: SparkSession, data_dir: str) -> tuple[Tables, dt.date]:
    """The tables and the default report date, which moves on as sales arrive."""
    tables = Tables.load(spark, data_dir)
    return tables, latest_business_day(tables)


# ---------------------------------------------------------------- day level

def daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return daily.daily_ledger(t.tickets, t.expenses)


def financial_status_today(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return daily.financial_status_today(t.tickets, t.expenses, day)


def day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return daily.day_statistics(t.tickets, t.expenses, day)


def daily_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return daily.daily_product_report(t.tickets, t.products, day)


def daily_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return daily.daily_product_history(t.tickets, t.products)


def sales_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return daily.sales_of_day(t.tickets, t.products, day)


def expenses_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return daily.expenses_of_day(t.expenses, day)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return daily.table_counts(t.products, t.expenses, t.tickets, day)


def daily_distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return daily.daily_distinct_products_approx(t.tickets)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return daily.price_history(t.tickets, t.products)


# ------------------------------------------------------------ product level

def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.active_products(Tables.load(spark, data_dir).products)


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_prices(Tables.load(spark, data_dir).products)


def product_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_name_clashes(Tables.load(spark, data_dir).products)


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.product_ranking(t.tickets, t.products, day)


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.top_ten_products(t.tickets, t.products, day)


def top_products_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.top_products_month(t.tickets, t.products, day)


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.weekly_top_products(t.tickets, t.products, day)


def product_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.product_classification(t.tickets, t.products, day)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.category_trend(t.tickets, t.products, day)


def weekly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.weekly_top_categories(t.tickets, t.products, day)


def monthly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.monthly_top_categories(t.tickets, t.products, day)


def per_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return products.per_product_forecast(t.tickets, t.products, day)


# ------------------------------------------------------------- period level

def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.daily_trend(t.tickets, day)


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.recent_trend(t.tickets, day)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.hourly_profile(t.tickets, day)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.peak_hours(t.tickets, day)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.dashboard_kpis(t.tickets, t.expenses, day)


def weekly_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.weekly_by_day(t.tickets, day)


def week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.week_summary(t.tickets, day)


def monthly_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.monthly_by_day(t.tickets, day.year, day.month)


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.month_summary(t.tickets, day.year, day.month)


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.daily_averages(t.tickets, day)


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.forecast(t.tickets, day)


def forecast_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.forecast_recommendation(t.tickets, day)


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.backtest_forecast(Tables.load(spark, data_dir).tickets)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of the last 30 days as it was to be expected before them."""
    t, day = _open(spark, data_dir)
    return forecasts.product_demand_forecast(t.tickets, day - dt.timedelta(days=forecasts.HORIZON_DAYS))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range of next week's revenue for every day; how well past ranges held is written beside it."""
    tickets = Tables.load(spark, data_dir).tickets
    out = new_work_dir(spark, "forecast_ranges")
    forecasts.forecast_ranges(tickets).write.parquet(f"{out}/ranges")
    ranges = spark.read.schema("day date, low_revenue double, high_revenue double").parquet(f"{out}/ranges")
    forecasts.range_quality(tickets, ranges).write.parquet(f"{out}/quality")
    return ranges


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.revenue_change_drivers(Tables.load(spark, data_dir).tickets)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return drivers.price_change_effects(t.tickets, t.products)


def rush_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return rushes.rush_periods(Tables.load(spark, data_dir).tickets)


def _day_summaries(spark: SparkSession, data_dir: str, job: str) -> tuple[Tables, DataFrame]:
    """The tables, and their sales summarised by day in a new store."""
    t = Tables.load(spark, data_dir)
    store = new_work_dir(spark, job)
    day_summaries.write_day_summaries(t.tickets, store)
    return t, day_summaries.read_day_summaries(spark, store)


def bestseller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t, summaries = _day_summaries(spark, data_dir, "bestseller_history")
    return day_summaries.bestseller_history(summaries, t.products)


def rolling_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _, summaries = _day_summaries(spark, data_dir, "rolling_sales_profile")
    return day_summaries.rolling_sales_profile(summaries)


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged catalog, its tickets and the map of ids; return the catalog with its sales."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "merge_duplicate_products")
    catalog_merge.write_merged_catalog(spark, t.products, t.tickets, out)
    return catalog_merge.merged_products(spark, out)


def monthly_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return statements.monthly_profit_and_loss(t.tickets, t.products, t.expenses)


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return sections.report_sections(t.tickets, t.products, day)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return periods.weekday_profile(t.tickets, day)


# --------------------------------------------------------------- comparisons

def compare_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.compare_months(t.tickets, day)


def compare_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.compare_weeks(t.tickets, day)


def month_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.month_variation(t.tickets, day)


def week_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.week_variation(t.tickets, day)


def comparison_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.comparison_insights(t.tickets, day, "month")


def comparison_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.comparison_recommendations(t.tickets, day, "month")


def trend_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return comparison.trend_insights(t.tickets, t.products, day)


# ----------------------------------------------------------- data quality

def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return quality.check_integrity(t.tickets, t.products, t.expenses)


def off_hours_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.off_hours_sales(Tables.load(spark, data_dir).tickets)


def late_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_tickets(Tables.load(spark, data_dir).tickets)


def load_clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "load_clean_tickets")
    quality.load_clean_tickets(t.tickets, t.products, out)
    return quality.read_loaded(spark, out, TICKETS)


def load_clean_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "load_clean_expenses")
    quality.load_clean_expenses(t.expenses, out)
    return quality.read_loaded(spark, out, EXPENSES)


# ----------------------------------------------------------------- intake

def ingest_sale_requests(spark: SparkSession, data_dir: str, tickets: str | None = None,
                         rejected: str | None = None, finished: str | None = None) -> DataFrame:
    """Append the accepted submissions to ``tickets`` and the others to ``rejected``; return both.

    ``finished`` keeps which requests are done, for reruns. Tables that are not named are
    new ones in the work folder.
    """
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "ingest_sale_requests")
    tables = tickets or f"{out}/tickets", rejected or f"{out}/rejected"
    intake.write_intake(spark, t.sale_requests, t.products, *tables, finished or f"{out}/finished")
    return intake.read_intake(spark, *tables)


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return intake.rejections_by_reason(t.sale_requests, t.products)


# --------------------------------------------------------------- change sets

def product_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return changes.product_change_outcomes(t.products, t.product_changes, t.tickets)


def apply_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new catalog snapshot and the change outcomes; return the snapshot."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "apply_product_changes")
    dec = changes.product_change_decisions(t.products, t.product_changes, t.tickets)
    (dec.select("change_id", "op", "product_id", "reason").write.mode("overwrite")
     .parquet(f"{out}/outcomes"))
    (changes.apply_product_changes(t.products, t.product_changes, t.tickets, dec)
     .write.mode("overwrite").parquet(table_path(out, "products")))
    return read_table(spark, out, "products")


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return changes.catalog_history(t.products, t.product_changes, t.tickets)


def settle_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the settled sales, rejections, expenses and ledger; return the ledger."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "settle_books")
    settlement.settle_books(t, out)
    return settlement.read_ledger(spark, out)


def expense_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.load(spark, data_dir)
    return changes.expense_change_outcomes(t.expenses, t.expense_changes)


def apply_expense_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new expense table and the change outcomes; return the table."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "apply_expense_changes")
    (changes.expense_change_outcomes(t.expenses, t.expense_changes)
     .write.mode("overwrite").parquet(f"{out}/outcomes"))
    (changes.apply_expense_changes(t.expenses, t.expense_changes)
     .write.mode("overwrite").parquet(f"{out}/expenses"))
    return spark.read.parquet(f"{out}/expenses")


def apply_sale_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the remaining tickets and the void outcomes; return the outcomes."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "apply_sale_voids")
    outcomes = changes.sale_void_outcomes(t.sale_voids, t.tickets, t.products)
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    write_partitioned(changes.remaining_tickets(t.tickets, written), f"{out}/tickets", ["sale_date"])
    return written


# --------------------------------------------------------- stored summaries

def daily_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day x product summary partitioned by sale_date and read it back."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "daily_product_rollup")
    rollups.write_daily_product_rollup(t.tickets, out)
    schema = rollups.daily_product_rollup(t.tickets).schema
    return spark.read.schema(schema).parquet(out).select(*schema.names)


def incremental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tickets slice by slice (half-year created_at cut-offs) into a stored summary."""
    t = Tables.load(spark, data_dir)
    store = new_work_dir(spark, "incremental_daily_rollup")
    for until in rollups.slice_ends(t.tickets, days=183):
        rollups.merge_new_tickets(spark, t.tickets, store, until)
    schema = day_product_rollup(distinct_sales(t.tickets, ROLLUP_SALE_COLUMNS)).schema
    return rollups.read_rollup_store(spark, store, schema)


def publish_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger partitioned by day and read the published table back."""
    t = Tables.load(spark, data_dir)
    out = new_work_dir(spark, "publish_daily_ledger")
    rollups.publish_daily_ledger(spark, t.tickets, t.expenses, out)
    schema = daily.daily_ledger(t.tickets, t.expenses).schema
    return spark.read.schema(schema).parquet(out).select(*schema.names)


# ---------------------------------------------------------------- documents

def _publish(spark: SparkSession, doc: DataFrame, job: str) -> DataFrame:
    """Write the document and return what was written, read back."""
    out = new_work_dir(spark, job)
    write_document(doc, out)
    return spark.read.schema(doc.schema).json(out)


def dashboard_document(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return _publish(spark, documents.dashboard_document(t.tickets, t.expenses, t.products, day),
                    "dashboard_document")


def weekly_report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return _publish(spark, documents.weekly_report_document(t.tickets, t.products, day),
                    "weekly_report_document")


def monthly_report_document(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return _publish(spark, documents.monthly_report_document(t.tickets, t.products, day.year, day.month),
                    "monthly_report_document")


def forecast_document(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return _publish(spark, documents.forecast_document(t.tickets, t.products, day), "forecast_document")


def trends_document(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return _publish(spark, documents.trends_document(t.tickets, t.products, day), "trends_document")


def comparison_document(spark: SparkSession, data_dir: str) -> DataFrame:
    t, day = _open(spark, data_dir)
    return _publish(spark, documents.comparison_document(t.tickets, day, "month"),
                    "comparison_document")

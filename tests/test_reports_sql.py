"""Every report against an independent DuckDB statement of what it returns.

Each report runs at the latest business day and at a date in the middle of the
history, where the windows without an upper bound also take in later days.
"""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import duck_for
from daybook.plans import (
    comparison, daily, drivers, forecasts, intake, periods, products, quality, rollups, rushes, statements,
)
from daybook.sources import Tables

MID_HISTORY = dt.date(2024, 3, 1)


def _month(fn):
    return lambda t, d: fn(t.tickets, d.year, d.month)


# name -> (report of (tables, as_of), statement, key columns)
REPORTS = {
    "daily_ledger": (lambda t, d: daily.daily_ledger(t.tickets, t.expenses), daily.DAILY_LEDGER_SQL, ["day"]),
    "financial_status_today": (lambda t, d: daily.financial_status_today(t.tickets, t.expenses, d),
                               daily.FINANCIAL_STATUS_TODAY_SQL, ["day"]),
    "day_statistics": (lambda t, d: daily.day_statistics(t.tickets, t.expenses, d),
                       daily.DAY_STATISTICS_SQL, []),
    "daily_product_report": (lambda t, d: daily.daily_product_report(t.tickets, t.products, d),
                             daily.DAILY_PRODUCT_REPORT_SQL, ["product_id"]),
    "daily_product_history": (lambda t, d: daily.daily_product_history(t.tickets, t.products),
                              daily.DAILY_PRODUCT_HISTORY_SQL, ["sale_date", "product_id"]),
    "sales_of_day": (lambda t, d: daily.sales_of_day(t.tickets, t.products, d),
                     daily.SALES_OF_DAY_SQL, ["sale_id"]),
    "expenses_of_day": (lambda t, d: daily.expenses_of_day(t.expenses, d),
                        daily.EXPENSES_OF_DAY_SQL, ["expense_id"]),
    "table_counts": (lambda t, d: daily.table_counts(t.products, t.expenses, t.tickets, d),
                     daily.TABLE_COUNTS_SQL, ["table_label"]),
    "price_history": (lambda t, d: daily.price_history(t.tickets, t.products),
                      daily.PRICE_HISTORY_SQL, ["product_id", "unit_price"]),
    "active_products": (lambda t, d: products.active_products(t.products),
                        products.ACTIVE_PRODUCTS_SQL, ["product_id"]),
    "category_prices": (lambda t, d: products.category_prices(t.products),
                        products.CATEGORY_PRICES_SQL, ["category"]),
    "product_name_clashes": (lambda t, d: products.product_name_clashes(t.products),
                             products.PRODUCT_NAME_CLASHES_SQL, ["product_id"]),
    "product_ranking": (lambda t, d: products.product_ranking(t.tickets, t.products, d),
                        products.PRODUCT_RANKING_SQL, ["product_id"]),
    "top_ten_products": (lambda t, d: products.top_ten_products(t.tickets, t.products, d),
                         products.TOP_TEN_PRODUCTS_SQL, ["rank"]),
    "top_products_month": (lambda t, d: products.top_products_month(t.tickets, t.products, d),
                           products.TOP_PRODUCTS_MONTH_SQL, ["rank"]),
    "weekly_top_products": (lambda t, d: products.weekly_top_products(t.tickets, t.products, d),
                            products.WEEKLY_TOP_PRODUCTS_SQL, ["rank"]),
    "product_classification": (lambda t, d: products.product_classification(t.tickets, t.products, d),
                               products.PRODUCT_CLASSIFICATION_SQL, ["product_id"]),
    "category_trend": (lambda t, d: products.category_trend(t.tickets, t.products, d),
                       products.CATEGORY_TREND_SQL, ["category"]),
    "weekly_top_categories": (lambda t, d: products.weekly_top_categories(t.tickets, t.products, d),
                              products.WEEKLY_TOP_CATEGORIES_SQL, ["category"]),
    "monthly_profit_and_loss": (lambda t, d: statements.monthly_profit_and_loss(t.tickets, t.products, t.expenses),
                                statements.MONTHLY_PROFIT_AND_LOSS_SQL, ["month", "line", "category"]),
    "backtest_forecast": (lambda t, d: forecasts.backtest_forecast(t.tickets),
                          forecasts.BACKTEST_FORECAST_SQL, ["day"]),
    "revenue_change_drivers": (lambda t, d: drivers.revenue_change_drivers(t.tickets),
                               drivers.REVENUE_CHANGE_DRIVERS_SQL, ["month", "product_id"]),
    "price_change_effects": (lambda t, d: drivers.price_change_effects(t.tickets, t.products),
                             drivers.PRICE_CHANGE_EFFECTS_SQL, ["product_id", "change_day"]),
    "rush_periods": (lambda t, d: rushes.rush_periods(t.tickets), rushes.RUSH_PERIODS_SQL, ["started_at"]),
    "monthly_top_categories": (lambda t, d: products.monthly_top_categories(t.tickets, t.products, d),
                               products.MONTHLY_TOP_CATEGORIES_SQL, ["category"]),
    "per_product_forecast": (lambda t, d: products.per_product_forecast(t.tickets, t.products, d),
                             products.PER_PRODUCT_FORECAST_SQL, ["product_id"]),
    "daily_trend": (lambda t, d: periods.daily_trend(t.tickets, d), periods.DAILY_TREND_SQL, ["sale_date"]),
    "recent_trend": (lambda t, d: periods.recent_trend(t.tickets, d), periods.RECENT_TREND_SQL, ["sale_date"]),
    "hourly_profile": (lambda t, d: periods.hourly_profile(t.tickets, d), periods.HOURLY_PROFILE_SQL, ["hour"]),
    "peak_hours": (lambda t, d: periods.peak_hours(t.tickets, d), periods.PEAK_HOURS_SQL, ["hour"]),
    "dashboard_kpis": (lambda t, d: periods.dashboard_kpis(t.tickets, t.expenses, d),
                       periods.DASHBOARD_KPIS_SQL, []),
    "weekly_by_day": (lambda t, d: periods.weekly_by_day(t.tickets, d), periods.WEEKLY_BY_DAY_SQL, ["sale_date"]),
    "week_summary": (lambda t, d: periods.week_summary(t.tickets, d), periods.WEEK_SUMMARY_SQL, []),
    "monthly_by_day": (_month(periods.monthly_by_day), periods.MONTHLY_BY_DAY_SQL, ["sale_date"]),
    "month_summary": (_month(periods.month_summary), periods.MONTH_SUMMARY_SQL, []),
    "daily_averages": (lambda t, d: periods.daily_averages(t.tickets, d), periods.DAILY_AVERAGES_SQL, []),
    "forecast": (lambda t, d: periods.forecast(t.tickets, d), periods.FORECAST_SQL, []),
    "forecast_recommendation": (lambda t, d: periods.forecast_recommendation(t.tickets, d),
                                periods.FORECAST_RECOMMENDATION_SQL, []),
    "weekday_profile": (lambda t, d: periods.weekday_profile(t.tickets, d), periods.WEEKDAY_PROFILE_SQL, ["dow"]),
    "compare_months": (lambda t, d: comparison.compare_months(t.tickets, d),
                       comparison.COMPARE_MONTHS_SQL, ["period"]),
    "compare_weeks": (lambda t, d: comparison.compare_weeks(t.tickets, d),
                      comparison.COMPARE_WEEKS_SQL, ["period"]),
    "month_variation": (lambda t, d: comparison.month_variation(t.tickets, d),
                        comparison.MONTH_VARIATION_SQL, ["metric"]),
    "week_variation": (lambda t, d: comparison.week_variation(t.tickets, d),
                       comparison.WEEK_VARIATION_SQL, ["metric"]),
    "comparison_insights": (lambda t, d: comparison.comparison_insights(t.tickets, d, "month"),
                            comparison.COMPARISON_INSIGHTS_SQL, ["seq"]),
    "comparison_recommendations": (lambda t, d: comparison.comparison_recommendations(t.tickets, d, "month"),
                                   comparison.COMPARISON_RECOMMENDATIONS_SQL, ["seq"]),
    "trend_insights": (lambda t, d: comparison.trend_insights(t.tickets, t.products, d),
                       comparison.TREND_INSIGHTS_SQL, []),
    "check_integrity": (lambda t, d: quality.check_integrity(t.tickets, t.products, t.expenses),
                        quality.CHECK_INTEGRITY_SQL, ["table_name", "rule"]),
    "off_hours_sales": (lambda t, d: quality.off_hours_sales(t.tickets), quality.OFF_HOURS_SALES_SQL, ["sale_id"]),
    "late_tickets": (lambda t, d: quality.late_tickets(t.tickets), quality.LATE_TICKETS_SQL, ["sale_id"]),
    "ingest_sale_requests": (lambda t, d: intake.ingest_sale_requests(t.sale_requests, t.products),
                             intake.INGEST_SALE_REQUESTS_SQL, ["request_id"]),
    "rejections_by_reason": (lambda t, d: intake.rejections_by_reason(t.sale_requests, t.products),
                             intake.REJECTIONS_BY_REASON_SQL, ["request_day", "reason"]),
    "daily_product_rollup": (lambda t, d: rollups.daily_product_rollup(t.tickets),
                             rollups.DAILY_PRODUCT_ROLLUP_SQL, ["sale_date", "product_id"]),
}

DATED = {"financial_status_today", "day_statistics", "daily_product_report", "sales_of_day",
         "expenses_of_day", "table_counts", "product_ranking", "top_ten_products",
         "top_products_month", "weekly_top_products", "product_classification", "category_trend",
         "weekly_top_categories", "monthly_top_categories", "per_product_forecast", "daily_trend", "recent_trend",
         "hourly_profile", "peak_hours", "dashboard_kpis", "weekly_by_day", "week_summary",
         "monthly_by_day", "month_summary", "daily_averages", "forecast", "forecast_recommendation",
         "weekday_profile", "compare_months", "compare_weeks", "month_variation", "week_variation",
         "comparison_insights", "comparison_recommendations", "trend_insights"}

CASES = [(name, "sf0.01", "latest") for name in REPORTS] + \
    [(name, "odd", "latest") for name in REPORTS] + \
    [(name, "sf0.01", "mid") for name in sorted(DATED)]

_cache: dict = {}


def _setup(spark, base):
    if base not in _cache:
        con = duck_for(base)
        latest = con.execute("SELECT max(sale_date) FROM tickets").fetchall()[0][0]
        _cache[base] = (Tables.load(spark, base), con, latest)
    return _cache[base]


@pytest.mark.parametrize("name,data,when", CASES)
def test_report_matches_statement(spark, name, data, when):
    from conftest import data_dir
    tables, con, latest = _setup(spark, data_dir(data))
    as_of = latest if when == "latest" else MID_HISTORY
    report, sql, key = REPORTS[name]
    got = spark_rows(report(tables, as_of))
    want = duck_rows(con, sql.replace("{as_of}", f"DATE '{as_of.isoformat()}'"))
    columns = list(want[0].keys()) if want else None
    if name == "forecast_recommendation":
        assert set(got[0]) >= {"kind", "avg_daily_revenue", "message"} and got[0]["message"]
    assert_same_rows(got, want, key or (columns or []), columns)

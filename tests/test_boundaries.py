"""Boundary behaviour on tiny hand-built tables: thresholds, empty days, ties,
labels, and month and year edges."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import expense, frames, money, product, request, ticket
from daybook.functions import labels as L
from daybook.functions.money import pct_change, trend_label
from daybook.functions.time import hour_label, local_wall_time, month_bounds
from daybook.plans import comparison, daily, intake, periods, products

D = dt.date(2024, 5, 15)


def test_hour_labels(spark):
    df = spark.createDataFrame([(h,) for h in (0, 5, 6, 11, 12, 13, 23)], "h int")
    got = [r[0] for r in df.select(hour_label("h")).collect()]
    assert got == ["12:00 AM", "05:00 AM", "06:00 AM", "11:00 AM", "12:00 PM", "01:00 PM", "11:00 PM"]


@pytest.mark.parametrize("cur,prev,pct,trend", [
    (110, 100, 10.0, L.TREND_MODERATE_GROWTH), (111, 100, 11.0, L.TREND_STRONG_GROWTH),
    (100, 100, 0.0, L.TREND_STABLE), (91, 100, -9.0, L.TREND_MODERATE_DECLINE),
    (90, 100, -10.0, L.TREND_STRONG_DECLINE), (5, 0, 100.0, L.TREND_STRONG_GROWTH),
    (0, 0, 0.0, L.TREND_STABLE), (1, 3, -66.67, L.TREND_STRONG_DECLINE),
])
def test_pct_change_and_trend(spark, cur, prev, pct, trend):
    row = spark.createDataFrame([(float(cur), float(prev))], "c double, p double").select(
        pct_change("c", "p").alias("pct")).select("pct", trend_label("pct").alias("t")).first()
    assert row["pct"] == pytest.approx(pct) and row["t"] == trend


def test_local_time_is_utc_minus_five(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(local_wall_time("ts")).first()[0] == dt.datetime(2023, 12, 31, 22, 30)


def test_month_bounds_reject_invalid():
    assert month_bounds(2024, 2) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    with pytest.raises(ValueError):
        month_bounds(2024, 13)
    with pytest.raises(ValueError):
        month_bounds(2024, 0)


def test_ledger_status_and_inactive_only_day(spark):
    day2, day3 = D + dt.timedelta(days=1), D + dt.timedelta(days=2)
    prods, tix, exps, _ = frames(
        spark, [product(1, "Tinto")],
        [ticket(1, 1, 2, 1500, D), ticket(1, 1, 2, 1500, D), ticket(2, 1, 1, 1500, day2)],
        [expense(1, 3000, D), expense(2, 1000, day2), expense(3, 700, day3, active=False)])
    rows = {r["day"]: r for r in daily.daily_ledger(tix, exps).collect()}
    assert rows[D]["status"] == L.STATUS_BREAK_EVEN and rows[D]["transactions"] == 1
    assert rows[day2]["status"] == L.STATUS_PROFIT
    empty = rows[day3]
    assert empty["status"] == L.STATUS_BREAK_EVEN and empty["revenue"] == 0
    assert empty["first_sale_time"] == "06:00:00" and empty["transactions"] == 0


def test_day_statistics_without_sales(spark):
    prods, tix, exps, _ = frames(spark, [product(1, "Tinto")], [ticket(1, 1, 1, 1000, D)],
                                 [expense(1, 500, D + dt.timedelta(days=1))])
    row = daily.day_statistics(tix, exps, D + dt.timedelta(days=1)).first()
    assert row["transactions"] == 0 and row["distinct_products"] == 0
    assert row["revenue"] is None and row["avg_total"] is None and row["min_total"] is None
    assert row["expenses"] == money(500) and row["expense_count"] == 1 and row["net"] == money(-500)


def test_performance_and_class_thresholds(spark):
    units = {1: 0, 2: 4, 3: 5, 4: 9, 5: 10, 6: 19, 7: 20, 8: 49, 9: 50}
    prods = [product(pid, f"P{pid}") for pid in units] + [product(99, "Off", active=False)]
    tix = []
    sid = 0
    for pid, n in units.items():
        for _ in range(n):
            sid += 1
            tix.append(ticket(sid, pid, 1, 1000, D))
    tix.append(ticket(999, 99, 100, 1000, D))
    p, t, _, _ = frames(spark, prods, tix)
    ranking = {r["product_id"]: r["performance"] for r in products.product_ranking(t, p, D).collect()}
    assert 99 not in ranking
    assert [ranking[i] for i in range(1, 10)] == [
        L.PERFORMANCE_NONE, L.PERFORMANCE_LOW, L.PERFORMANCE_LOW, L.PERFORMANCE_LOW,
        L.PERFORMANCE_MEDIUM, L.PERFORMANCE_MEDIUM, L.PERFORMANCE_MEDIUM, L.PERFORMANCE_MEDIUM,
        L.PERFORMANCE_HIGH]
    classes = {r["product_id"]: r["classification"] for r in products.product_classification(t, p, D).collect()}
    assert [classes[i] for i in range(1, 10)] == [
        L.CLASS_UNSOLD, L.CLASS_SLOW, L.CLASS_REGULAR, L.CLASS_REGULAR, L.CLASS_POPULAR,
        L.CLASS_POPULAR, L.CLASS_STAR, L.CLASS_STAR, L.CLASS_STAR]


def test_windows_without_upper_bound_take_later_days(spark):
    later = D + dt.timedelta(days=40)
    p, t, _, _ = frames(spark, [product(1, "Tinto")],
                        [ticket(1, 1, 3, 1000, D), ticket(2, 1, 4, 1000, later)])
    ranking = products.product_ranking(t, p, D).first()
    assert ranking["units"] == 7
    assert periods.daily_trend(t, D).count() == 1


def test_week_summary_ties_and_empty(spark):
    p, t, _, _ = frames(spark, [product(1, "A")], [
        ticket(1, 1, 1, 2000, D - dt.timedelta(days=3)), ticket(2, 1, 1, 2000, D - dt.timedelta(days=1)),
        ticket(3, 1, 1, 1000, D - dt.timedelta(days=2)), ticket(4, 1, 1, 1000, D)])
    row = periods.week_summary(t, D).first()
    assert row["days_operated"] == 4
    assert row["best_day"] == D - dt.timedelta(days=3) and row["worst_day"] == D - dt.timedelta(days=2)
    empty = periods.week_summary(t, D + dt.timedelta(days=30)).first()
    assert (empty["days_operated"], empty["best_day"], empty["best_revenue"]) == (0, None, 0)


def test_compare_months_across_year_and_empty_previous(spark):
    jan = dt.date(2024, 1, 10)
    p, t, _, _ = frames(spark, [product(1, "A")], [
        ticket(1, 1, 1, 1000, jan), ticket(2, 1, 1, 1000, dt.date(2024, 1, 31))])
    rows = {r["period"]: r for r in comparison.compare_months(t, jan).collect()}
    assert rows["current"]["transactions"] == 2 and rows["current"]["operating_days"] == 2
    assert rows["previous"]["transactions"] == 0 and rows["previous"]["avg_ticket"] == 0
    var = {r["metric"]: r for r in comparison.month_variation(t, jan).collect()}
    assert var["revenue"]["pct_change"] == 100.0 and var["distinct_products"]["trend"] is None
    recs = [r["recommendation"] for r in comparison.comparison_recommendations(t, jan).orderBy("seq").collect()]
    assert recs == ["keep_strategy", "add_premium", "review_peak_hours"]


def test_insights_fallback_and_order(spark):
    p, t, _, _ = frames(spark, [product(1, "A")], [
        ticket(1, 1, 1, 1000, D - dt.timedelta(days=8)), ticket(2, 1, 1, 1000, D)])
    got = [r["insight"] for r in comparison.comparison_insights(t, D, "week").orderBy("seq").collect()]
    assert got == ["revenue_stable"]
    p, t, _, _ = frames(spark, [product(1, "A")], [
        ticket(1, 1, 1, 1000, D - dt.timedelta(days=8)), ticket(2, 1, 1, 1000, D - dt.timedelta(days=9)),
        ticket(3, 1, 1, 1300, D)])
    got = [r["insight"] for r in comparison.comparison_insights(t, D, "week").orderBy("seq").collect()]
    assert got == ["revenue_fall", "ticket_up"]


def test_intake_rules_in_order(spark):
    at = dt.datetime(2024, 5, 15, 13, 0, tzinfo=dt.timezone.utc)
    prods = [product(1, "A", price=6000), product(2, "B", active=False)]
    reqs = [request(1, None, 1, at), request(2, 0, 1, at), request(3, 1, 0, at), request(4, 1, 101, at),
            request(5, 7, 1, at), request(6, 2, 1, at), request(7, 1, 84, at), request(8, 1, None, at),
            request(8, 1, None, at, at + dt.timedelta(days=2)), request(9, None, 0, at)]
    p, _, _, r = frames(spark, prods, requests=reqs)
    got = {x["request_id"]: x for x in intake.ingest_sale_requests(r, p).collect()}
    assert [got[i]["reason"] for i in range(1, 10)] == [
        "missing_product", "missing_product", "bad_quantity", "bad_quantity", "product_not_found",
        "product_not_found", "total_over_limit", None, "missing_product"]
    assert got[7]["unit_price"] == money(6000) and got[7]["total"] == money(504000)
    assert got[8]["quantity"] == 1 and got[8]["total"] == money(6000)
    assert got[8]["sale_ts"] == dt.datetime(2024, 5, 15, 8, 0) and got[3]["unit_price"] is None


def test_catalog_is_broadcast_and_windows_are_pushed(spark):
    p, t, _, _ = frames(spark, [product(1, "A")], [ticket(1, 1, 1, 1000, D)])
    report = daily.daily_product_report(t, p, D)
    report.collect()                        # the size of the catalog is measured as it runs
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_unsold_products_stay_in_category_figures(spark):
    p, t, _, _ = frames(spark, [product(1, "A", category=None), product(2, "B", category="X"),
                                product(3, "C", category="X ")], [ticket(1, 2, 2, 1000, D)])
    rows = {r["category"]: r for r in products.category_trend(t, p, D).collect()}
    assert set(rows) == {None, "X", "X "}
    assert rows[None]["transactions"] == 0 and rows[None]["avg_ticket"] == 0.0
    assert rows["X"]["units"] == 2


def test_table_counts_has_three_rows_even_when_empty(spark):
    p, t, e, _ = frames(spark, [product(1, "A", active=False)])
    rows = {r["table_label"]: r["rows"] for r in daily.table_counts(p, e, t, D).collect()}
    assert rows == {L.COUNT_PRODUCTS: 0, L.COUNT_EXPENSES: 0, L.COUNT_SALES: 0}


def test_dashboard_without_sales_is_zero(spark):
    p, t, e, _ = frames(spark, [product(1, "A")], [], [expense(1, 100, D)])
    row = periods.dashboard_kpis(t, e, D).first()
    assert row["today_transactions"] == 0 and row["first_sale_time"] is None
    assert row["today_net"] == money(-100) and row["yesterday_net"] == 0


def test_off_hours_uses_recorded_time(spark):
    created = dt.datetime(2024, 5, 15, 20, 0, tzinfo=dt.timezone.utc)  # 15:00 local
    p, t, _, _ = frames(spark, [product(1, "A")], [ticket(1, 1, 1, 1000, D, hour=8, created=created)])
    from daybook.plans import quality
    row = quality.off_hours_sales(t).first()
    assert row["recorded_hour"] == 15 and row["sale_ts"].hour == 8
    assert quality.late_tickets(t).first()["delay_seconds"] == 7 * 3600


def test_report_period_checks(spark):
    p, t, _, _ = frames(spark, [product(1, "A")], [ticket(1, 1, 1, 1000, D)])
    with pytest.raises(ValueError):
        periods.monthly_by_day(t, 2024, 13)
    with pytest.raises(ValueError):
        periods.month_summary(t, 2019, 5, min_year=2020)
    assert periods.monthly_by_day(t, 1998, 5, min_year=1990).count() == 0


def test_month_comparison_aligned_to_date(spark):
    mar31 = dt.date(2024, 3, 31)
    p, t, _, _ = frames(spark, [product(1, "A")], [
        ticket(1, 1, 1, 1000, dt.date(2024, 2, 29)), ticket(2, 1, 1, 1000, dt.date(2024, 3, 1)),
        ticket(3, 1, 1, 1000, dt.date(2024, 2, 10))])
    rows = {r["period"]: r["transactions"] for r in comparison.compare_months(t, mar31, "to_date").collect()}
    assert rows == {"current": 1, "previous": 2}
    early = {r["period"]: r["transactions"]
             for r in comparison.compare_months(t, dt.date(2024, 3, 5), "to_date").collect()}
    assert early == {"current": 1, "previous": 0}


def test_catalog_order_by_collation(spark):
    p, _, _, _ = frames(spark, [product(1, "Zeta"), product(2, "agua"), product(3, "Árbol"),
                                product(4, "Brownie")])
    assert [r["name"] for r in products.active_products(p).collect()] == ["Brownie", "Zeta", "agua", "Árbol"]
    assert [r["name"] for r in products.active_products(p, "es").collect()] == ["agua", "Árbol", "Brownie", "Zeta"]

"""Hand-computed figures for one business day of sample data.

The rows are sample data (a shop's seed day: fifteen sales between 06:15 and
11:45 and thirteen expenses), not real sales; every expected number below was
worked out by hand from them.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import expense, frames, money, product, ticket
from daybook.functions import labels as L
from daybook.plans import daily, periods, products

DAY = dt.date(2024, 8, 6)

# (product_id, quantity, unit_price, "HH:MM") of the sample day's sales.
SALES = [
    (1, 2, 2500, "06:15"), (2, 1, 3000, "06:30"), (25, 1, 3000, "06:45"), (1, 3, 2500, "07:00"),
    (21, 2, 3000, "07:15"), (3, 2, 3500, "08:30"), (32, 1, 3500, "08:45"), (13, 1, 3500, "09:00"),
    (4, 1, 4000, "09:30"), (41, 1, 4000, "09:45"), (22, 1, 5000, "10:15"), (5, 1, 4500, "10:30"),
    (36, 1, 6000, "11:00"), (15, 2, 4000, "11:30"), (43, 1, 4500, "11:45"),
]

# Amounts of the sample day's expenses.
EXPENSES = [45000, 32000, 18000, 12000, 25000, 85000, 35000, 20000, 15000, 8000, 10000, 25000, 40000]


@pytest.fixture(scope="module")
def seed(spark):
    prices = {pid: price for pid, _, price, _ in SALES}
    prods = [product(pid, f"Producto {pid}", price=price) for pid, price in sorted(prices.items())]
    tix = [ticket(i + 1, pid, qty, price, DAY, hour=int(hm[:2]), minute=int(hm[3:]))
           for i, (pid, qty, price, hm) in enumerate(SALES)]
    exps = [expense(i + 1, amount, DAY) for i, amount in enumerate(EXPENSES)]
    p, t, e, _ = frames(spark, prods, tix, exps)
    return p, t, e


def test_day_figures(seed):
    p, t, e = seed
    row = daily.financial_status_today(t, e, DAY).first()
    assert row["transactions"] == 15 and row["units"] == 21 and row["distinct_products"] == 14
    assert row["revenue"] == money(74500) and row["expenses"] == money(370000)
    assert row["net"] == money(-295500) and row["status"] == L.STATUS_LOSS
    assert (row["first_sale_time"], row["last_sale_time"]) == ("06:15:00", "11:45:00")
    assert (row["min_total"], row["max_total"]) == (money(3000), money(8000))
    stats = daily.day_statistics(t, e, DAY).first()
    assert stats["expense_count"] == 13 and stats["avg_total"] == pytest.approx(74500 / 15)


def test_hours_and_peaks(seed):
    p, t, e = seed
    hours = {r["hour"]: r for r in periods.hourly_profile(t, DAY).collect()}
    assert {h: r["transactions"] for h, r in hours.items()} == {6: 3, 7: 2, 8: 2, 9: 3, 10: 2, 11: 3}
    assert {h: int(r["revenue"]) for h, r in hours.items()} == {
        6: 11000, 7: 13500, 8: 10500, 9: 11500, 10: 9500, 11: 18500}
    assert [hours[h]["period"] for h in (6, 8, 9, 10, 11)] == [
        L.PERIOD_EARLY_MORNING, L.PERIOD_EARLY_MORNING, L.PERIOD_MID_MORNING, L.PERIOD_MID_MORNING,
        L.PERIOD_BEFORE_CLOSE]
    assert [r["hour_label"] for r in periods.peak_hours(t, DAY).orderBy("hour").collect()] == [
        "06:00 AM", "09:00 AM", "11:00 AM"]


def test_top_products(seed):
    p, t, e = seed
    top = products.top_ten_products(t, p, DAY).orderBy("rank").collect()
    assert (top[0]["product_id"], top[0]["units"], top[0]["revenue"]) == (1, 5, money(12500))
    assert top[0]["performance"] == L.PERFORMANCE_LOW and len(top) == 10
    assert [r["product_id"] for r in top[1:4]] == [15, 3, 21]

"""Reports from stored day summaries, forecast ranges, rushes, revenue drivers and merged products."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import frames, product, ticket
from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir, duck_for
from daybook.plans import catalog_merge, day_summaries, drivers, forecasts, rushes
from daybook.session import new_work_dir
from daybook.sources import Tables

D = dt.date(2024, 3, 31)


def _by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_reports_from_summaries_written_in_two_parts(spark, data):
    t, con = Tables.load(spark, data_dir(data)), duck_for(data_dir(data))
    store = new_work_dir(spark, "test_day_summaries")
    day_summaries.write_day_summaries(t.tickets.filter("sale_date <= '2024-05-10'"), store)
    early = spark_rows(day_summaries.bestseller_history(day_summaries.read_day_summaries(spark, store), t.products))
    day_summaries.write_day_summaries(t.tickets, store, since=dt.date(2024, 5, 11))
    stored = day_summaries.read_day_summaries(spark, store)
    best = spark_rows(day_summaries.bestseller_history(stored, t.products))
    assert_same_rows(best, duck_rows(con, day_summaries.BESTSELLER_HISTORY_SQL), ["day", "rank"])
    assert_same_rows(spark_rows(day_summaries.rolling_sales_profile(stored)),
                     duck_rows(con, day_summaries.ROLLING_SALES_PROFILE_SQL), ["day", "window_days"])
    best = _by_key(best, "day", "rank")
    assert early and all(best[key] == row for key, row in _by_key(early, "day", "rank").items())


def test_empty_summaries_and_tickets(spark):
    goods, none, _, _ = frames(spark, [product(1, "A")])
    stored = day_summaries.read_day_summaries(spark, new_work_dir(spark, "test_no_summaries"))
    for frame in (day_summaries.bestseller_history(stored, goods), day_summaries.rolling_sales_profile(stored),
                  rushes.rush_periods(none), drivers.revenue_change_drivers(none),
                  drivers.price_change_effects(none, goods), forecasts.forecast_ranges(none)):
        assert frame.collect() == []


def test_a_pause_of_exactly_the_gap_and_midnight_do_not_end_a_run(spark):
    at = [(23, 50), (23, 55), (23, 59)], [(0, 4), (0, 9), (0, 15), (12, 0)]
    sales = [ticket(day * 10 + i, 1, 1, 1000, D + dt.timedelta(days=day), hour, minute)
             for day, times in enumerate(at) for i, (hour, minute) in enumerate(times)]
    got = sorted((r.started_at, r.ended_at, r.transactions)
                 for r in rushes.rush_periods(frames(spark, tickets=sales + sales[:2])[1]).collect())
    moment = lambda day, hour, minute: dt.datetime(2024, 3, 31, hour, minute) + dt.timedelta(days=day)
    assert got == [(moment(0, 23, 50), moment(1, 0, 9), 5), (moment(1, 0, 15), moment(1, 0, 15), 1),
                   (moment(1, 12, 0), moment(1, 12, 0), 1)]


def test_effects_add_up_over_a_month_without_sales(spark):
    sales = [ticket(1, 1, 3, 1000, dt.date(2024, 1, 9)), ticket(2, 2, 1, 2500, dt.date(2024, 1, 9)),
             ticket(3, 1, 4, 1100, dt.date(2024, 3, 9)), ticket(4, 1, 7, 1300, dt.date(2024, 4, 9)),
             ticket(5, 3, 2, 900, dt.date(2024, 4, 9))]
    rows = spark_rows(drivers.revenue_change_drivers(frames(spark, tickets=sales)[1]))
    for r in rows:
        assert r["volume_effect"] + r["price_effect"] + r["mix_effect"] == r["revenue"] - r["previous_revenue"]
    found = {(r["month"].month, r["product_id"]): tuple(map(int, (r["volume_effect"], r["price_effect"], r["mix_effect"])))
             for r in rows}
    assert found == {(2, 1): (-3000, 0, 0), (2, 2): (-2500, 0, 0), (3, 1): (0, 0, 4400),
                     (4, 1): (5500, 1400, -2200), (4, 3): (0, 0, 1800)}


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1"])
def test_four_of_five_weeks_fall_into_their_range(spark, data):
    tickets = Tables.load(spark, data_dir(data)).tickets
    ranges = forecasts.forecast_ranges(tickets).checkpoint()
    quality = forecasts.range_quality(tickets, ranges).first()
    assert 0.72 <= quality.coverage <= 0.88, quality
    assert quality.mean_width <= 4.5 * quality.mean_error, quality
    known = tickets.filter("sale_date <= '2024-02-20'")
    before = _by_key(spark_rows(forecasts.forecast_ranges(known)), "day")
    after = _by_key(spark_rows(ranges), "day")
    assert all(after[day] == row for day, row in before.items())
    assert all(0 <= r["low_revenue"] <= r["high_revenue"] for r in after.values())


def test_merging_products_twice_changes_nothing(spark):
    # Made-up catalog: one name in three spellings, the first of them not on sale.
    goods = [product(1, "Café  Negro", active=False), product(2, "café negro "), product(3, "CAFÉ NEGRO"),
             product(4, "Cafe negro"), product(5, "Pan", active=False)]
    sales = [ticket(i, pid, 1, 1000, D) for i, pid in enumerate([1, 2, 2, 3, 4, 9])]
    catalog, tickets = frames(spark, goods, sales + sales[:1])[:2]
    out = new_work_dir(spark, "test_merge")
    results = []
    for turn in ("once", "twice"):
        catalog_merge.write_merged_catalog(spark, catalog, tickets, f"{out}/{turn}")
        rows = catalog_merge.merged_products(spark, f"{out}/{turn}").collect()
        results.append({r.product_id: (r.name, r.transactions) for r in rows})
        merged = {r.product_id: r.merged_products for r in rows}
        assert merged == ({2: 3, 4: 1, 5: 1} if turn == "once" else {2: 1, 4: 1, 5: 1})
        catalog, tickets = (spark.read.parquet(f"{out}/{turn}/{name}") for name in ("products", "tickets"))
    assert results[0] == results[1] == {2: ("café negro ", 4), 4: ("Cafe negro", 1), 5: ("Pan", 0)}
    assert tickets.filter("product_id = 9").count() == 1

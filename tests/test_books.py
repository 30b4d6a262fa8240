"""Catalog versions, settled books, the catalog stream, report sections and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import expense, frames, money, product, request, ticket
from compare import spark_rows
from conftest import data_dir
from daybook.plans import changes, forecasts, sections, settlement
from daybook.session import new_work_dir
from daybook.sources import Tables, table_path
from daybook.sources.schemas import EXPENSE_CHANGES, PRODUCT_CHANGES, SALE_VOIDS
from daybook.streaming import catalog as cs

UTC = dt.timezone.utc
D = dt.date(2024, 3, 4)
NOON = dt.datetime(2024, 3, 4, 17, 0, tzinfo=UTC)      # 12:00 local


def _at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_open_versions_are_the_catalog_and_leave_no_gaps(spark, data):
    t = Tables.load(spark, data_dir(data))
    rows = spark_rows(changes.catalog_history(t.products, t.product_changes, t.tickets))
    catalog = spark_rows(changes.apply_product_changes(t.products, t.product_changes, t.tickets))
    columns = ("product_id", "name", "price", "category", "active")
    kept = {tuple(r[c] for c in columns) for r in rows if r["valid_to"] is None}
    assert kept == {tuple(r[c] for c in columns) for r in catalog}
    by_product = {}
    for r in sorted(rows, key=lambda r: r["version"]):
        by_product.setdefault(r["product_id"], []).append(r)
    for versions in by_product.values():
        assert [v["version"] for v in versions] == list(range(1, len(versions) + 1))
        assert all(a["valid_to"] == b["valid_from"] for a, b in zip(versions, versions[1:]))
        assert (versions[0]["valid_from"] is None) == (versions[0]["origin_change_id"] is None)


def test_books_settle_sales_at_the_price_of_their_moment(spark):
    prods, tickets, expenses, requests = frames(
        spark, products=[product(1, "Tinto", price=2000), product(2, "Pandebono", price=3000)],
        tickets=[ticket(1, 1, 2, 2000, D), ticket(1, 1, 2, 2000, D), ticket(2, 1, 1, 2000, D)],
        expenses=[expense(1, 500, D)],
        requests=[request(1, 1, 1, _at(0)), request(2, 1, 1, _at(10)), request(3, 1, 1, _at(20)),
                  request(4, 2, 1, _at(0)), request(5, 2, 1, _at(20)), request(6, 9, 1, _at(0))])
    # Made-up requests: a new price at 12:10, and a product without sales removed at 12:15.
    tables = {
        "products": prods, "tickets": tickets, "expenses": expenses, "sale_requests": requests,
        "product_changes": spark.createDataFrame(
            [(1, "update", 1, "Tinto", "2500", None, _at(10)), (2, "delete", 2, None, None, None, _at(15))],
            PRODUCT_CHANGES),
        "sale_voids": spark.createDataFrame([], SALE_VOIDS).unionByName(
            spark.createDataFrame([(1, 2, _at(0))], "void_id bigint, sale_id bigint, requested_at timestamp"),
            allowMissingColumns=True),
        "expense_changes": spark.createDataFrame([], EXPENSE_CHANGES)}
    base, out = new_work_dir(spark, "test_books"), new_work_dir(spark, "test_settled")
    for name, rows in tables.items():
        rows.write.parquet(table_path(base, name))
    for _ in range(2):
        settlement.settle_books(Tables.load(spark, base), out)
        day, = spark_rows(settlement.read_ledger(spark, out))
        # 4000 at the till, then 2000 + 2500 + 2500 for product 1 and 3000 for product 2.
        assert (day["revenue"], day["expenses"], day["transactions"]) == (money(14000), money(500), 5)
    rejected = {r["request_id"]: r["reason"] for r in spark_rows(spark.read.parquet(f"{out}/rejected"))}
    assert rejected == {5: "product_not_found", 6: "product_not_found"}


def test_many_versions_are_not_compared_with_every_submission(spark):
    # Made-up price changes every two minutes, two of them at the same moment, until product 1 is removed.
    prods, tickets, _, requests = frames(
        spark, products=[product(1, "Tinto", price=1000), product(2, "Pandebono", price=3000)],
        requests=[request(i, i % 3 or None, 1, _at(i - 5)) for i in range(90)])
    updates = [(i, "update", 1, "Tinto", str(1000 + 100 * i), None, _at(2 * (i - (i == 9)))) for i in range(1, 30)]
    history = changes.catalog_history(prods, spark.createDataFrame(
        updates + [(30, "delete", 1, None, None, None, _at(70))], PRODUCT_CHANGES), tickets).checkpoint()
    assessed = settlement.assess_at_request_time(requests, history)
    assert "Join" not in assessed._jdf.queryExecution().optimizedPlan().toString()

    def price(i):
        if i % 3 != 1:
            return money(3000) if i % 3 else None
        past = [u for u in updates if u[-1] <= _at(i - 5)]
        return money(max(past, key=lambda u: (u[-1], u[0]))[4] if past else 1000) if i - 5 < 70 else None
    assert {r["request_id"]: r["unit_price"] for r in spark_rows(assessed)} == {i: price(i) for i in range(90)}


@pytest.mark.parametrize("files", [1, 4])
def test_catalog_stream_equals_one_run_over_all_requests(spark, files):
    t = Tables.load(spark, data_dir("odd"))
    work = new_work_dir(spark, "test_catalog_stream")
    ordered = [r for r in t.product_changes.orderBy("requested_at", "change_id").collect()]
    size = -(-len(ordered) // files)
    for start in range(0, len(ordered), size):
        part = spark.createDataFrame(ordered[start:start + size], PRODUCT_CHANGES).coalesce(1)
        part.write.mode("append").parquet(f"{work}/landing")
        cs.run_catalog_changes(spark, f"{work}/landing", t.products, t.tickets, f"{work}/store", f"{work}/checkpoint")
    key = lambda r: r["change_id"]
    want = spark_rows(changes.product_change_outcomes(t.products, t.product_changes, t.tickets))
    assert sorted(spark_rows(cs.read_outcomes(spark, f"{work}/store")), key=key) == sorted(want, key=key)
    key = lambda r: r["product_id"]
    want = spark_rows(changes.apply_product_changes(t.products, t.product_changes, t.tickets))
    assert sorted(spark_rows(cs.read_catalog(spark, f"{work}/store", t.products)), key=key) == sorted(want, key=key)


def test_replayed_catalog_batch_writes_the_same_outcomes(spark):
    prods, tickets = frames(spark, products=[product(1, "Tinto")])[:2]
    work = new_work_dir(spark, "test_catalog_replay")
    batches = [spark.createDataFrame([(i, "create", None, "Nuevo", "3000", None, _at(i))], PRODUCT_CHANGES)
               for i in (1, 2)]
    handle = cs.catalog_handler(work, prods, tickets)
    for batch_id in (0, 1, 1):
        handle(batches[batch_id], batch_id)
        reasons = {r["change_id"]: r["reason"] for r in spark_rows(cs.read_outcomes(spark, work))}
        assert reasons == {1: None, 2: "duplicate_name"} if batch_id else {1: None}
    assert cs.read_catalog(spark, work, prods).count() == 2


def test_report_sections(spark):
    day = lambda back: D - dt.timedelta(days=back)
    prods, tickets = frames(
        spark, products=[product(1, "Tinto", category="Cafés"), product(2, "Pandebono", category=None)],
        tickets=[ticket(1, 1, 2, 2000, D, hour=7), ticket(2, 1, 1, 2000, day(6), hour=9),
                 ticket(3, 9, 1, 1000, day(7), hour=9), ticket(4, 1, 1, 2000, D + dt.timedelta(days=40), hour=9)])[:2]
    rows = {(r["report"], r["section"], r["item"]): (r["transactions"], r["units"], r["revenue"], r["avg_ticket"])
            for r in spark_rows(sections.report_sections(tickets, prods, D))}
    assert rows == {
        ("weekly", "peak_hours", "7"): (1, 2, 4000, 4000), ("weekly", "peak_hours", "9"): (1, 1, 2000, 2000),
        ("weekly", "previous_week", "total"): (1, 1, 1000, 1000),
        ("monthly", "top_products", "1"): (1, 2, 4000, 4000), ("monthly", "top_products", "2"): (0, 0, 0, 0),
        ("monthly", "categories", "Cafés"): (1, 2, 4000, 4000), ("monthly", "categories", None): (0, 0, 0, 0),
        ("monthly", "previous_month", "total"): (2, 2, 3000, 1500),
        ("forecast", "products", "1"): (None, 11, 21000, None),
        ("trends", "peak_hours", "9"): (3, 3, 5000, 5000 / 3),
        ("trends", "weekday_patterns", "Monday"): (None, 1.5, 2500, None),
        ("trends", "weekday_patterns", "Tuesday"): (None, 1, 2000, None),
        ("trends", "weekday_patterns", "Saturday"): (None, 1, 2000, None)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_demand_forecast_beats_the_last_week_and_ignores_later_sales(spark, data):
    tickets = Tables.load(spark, data_dir(data)).tickets
    latest = tickets.agg({"sale_date": "max"}).first()[0]
    as_of = latest - dt.timedelta(days=forecasts.HORIZON_DAYS)
    rows = spark_rows(forecasts.product_demand_forecast(tickets, as_of))
    known = tickets.filter(tickets.sale_date <= as_of)
    assert len(rows) == 30 * known.select("product_id").distinct().count()
    key = lambda r: (r["product_id"], r["day"])
    assert sorted(spark_rows(forecasts.product_demand_forecast(known, as_of)), key=key) == sorted(rows, key=key)
    sold = {(r["product_id"], r["sale_date"]): r["units"] for r in tickets.select(
        "sale_id", "product_id", "sale_date", "quantity").distinct().groupBy("product_id", "sale_date")
        .agg({"quantity": "sum"}).withColumnRenamed("sum(quantity)", "units").collect()}
    error = sum((r["predicted_units"] - sold.get((r["product_id"], r["day"]), 0)) ** 2 for r in rows)
    assert all(r["predicted_units"] >= 0 for r in rows)
    assert error <= forecasts.forecast_errors(tickets, as_of).first()["naive"]

"""Stores that outlive a stopped run, a replaced checkpoint or a CSV export."""

from __future__ import annotations

import datetime as dt
import time

from builders import frames, product, ticket
from compare import spark_rows
from daybook.operators.rollup import ROLLUP_SALE_COLUMNS, day_product_rollup
from daybook.operators.sales import distinct_sales
from daybook.plans import changes, quality, rollups
from daybook.session import new_work_dir
from daybook.sources import read_csv_table
from daybook.sources.schemas import PRODUCT_CHANGES
from daybook.streaming import tickets as ts

UTC = dt.timezone.utc
D = dt.date(2024, 3, 4)


def test_new_checkpoint_on_a_kept_store_adds_only_new_sales(spark):
    work = new_work_dir(spark, "test_new_checkpoint")
    old = frames(spark, tickets=[ticket(1, 1, 1, 1500, D)])[1]
    new = frames(spark, tickets=[ticket(2, 1, 1, 1500, D)])[1]
    old.write.parquet(f"{work}/landing")
    ts.run_daily_stats(spark, f"{work}/landing", f"{work}/store", f"{work}/checkpoint")
    new.write.mode("append").parquet(f"{work}/landing")
    ts.run_daily_stats(spark, f"{work}/landing", f"{work}/store", f"{work}/checkpoint_2")
    assert [r["transactions"] for r in spark_rows(ts.read_daily_stats(spark, f"{work}/store"))] == [2]


def test_summary_resumes_from_its_own_record(spark):
    sales = [ticket(i, i % 3, 1, 1500, D + dt.timedelta(days=i)) for i in range(1, 9)]
    tickets = frames(spark, tickets=sales)[1]
    store = new_work_dir(spark, "test_resume")
    ends = [dt.datetime(2024, 3, day, tzinfo=UTC) for day in (7, 9, 30)]
    rollups.merge_new_tickets(spark, tickets, store, ends[0])
    # A run that stopped right after it had begun a slice.
    rollups._record(spark, store, ends[1], finished=False)
    assert rollups.merge_new_tickets(spark, tickets, store, ends[2])
    assert rollups.merge_new_tickets(spark, tickets, store, ends[2]) == []
    full = day_product_rollup(distinct_sales(tickets, ROLLUP_SALE_COLUMNS))
    got = rollups.read_rollup_store(spark, store, full.schema)
    key = lambda r: r["sale_date"]
    assert sorted(spark_rows(got), key=key) == sorted(spark_rows(full.select(*got.columns)), key=key)


def test_many_requests_for_one_name_cost_no_more_than_for_many_names(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    prods, tickets = frames(spark, products=[product(1, "Tinto")])[:2]

    def outcome(names):
        rows = [(i, "create", None, name, "3000", None, start + dt.timedelta(seconds=i))
                for i, name in enumerate(names, 1)]
        requests = spark.createDataFrame(rows, PRODUCT_CHANGES)
        began = time.monotonic()
        reasons = [r["reason"] for r in changes.product_change_outcomes(prods, requests, tickets)
                   .orderBy("change_id").collect()]
        return reasons, time.monotonic() - began

    reasons, many_names = outcome(f"Producto {i}" for i in range(20_000))
    assert set(reasons) == {None}
    reasons, one_name = outcome("Nuevo" for _ in range(20_000))
    assert reasons[0] is None and set(reasons[1:]) == {"duplicate_name"}
    assert one_name < 2 * many_names + 5


def test_csv_text_is_kept_as_stored(spark):
    work = new_work_dir(spark, "test_csv_text")
    lines = ['sale_id,quantity,notes', '1,2,"first line', 'second ""line"""', '2,x,""', '3,1,', "4,1, a "]
    (spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1)
     .write.text(f"{work}/tickets.csv"))
    rows = {r["sale_id"]: r for r in spark_rows(read_csv_table(spark, f"{work}/tickets.csv", "tickets"))}
    assert {k: r["notes"] for k, r in rows.items()} == {
        1: 'first line\nsecond "line"', 2: "", 3: None, 4: " a "}
    assert rows[2]["quantity"] is None and rows[2]["product_id"] is None


def test_tickets_without_quantity_or_total_are_not_clean(spark):
    whole = ticket(1, 1, 1, 1500, D)
    no_quantity = (2, 1, None, *whole[3:])
    no_total = (3, 1, 1, whole[3], None, *whole[5:])
    prods, tickets = frames(spark, products=[product(1, "Tinto")], tickets=[whole, no_quantity, no_total])[:2]
    rules = {r["sale_id"]: r["rule"] for r in spark_rows(quality.classify_tickets(tickets, prods))}
    assert rules == {1: None, 2: "quantity_range", 3: "total_mismatch"}

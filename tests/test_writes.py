"""Jobs that write tables: clean loads, intake, summaries and the published ledger."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir, duck_for
from daybook.operators.rollup import ROLLUP_SALE_COLUMNS, day_product_rollup
from daybook.operators.sales import distinct_sales
from daybook.plans import daily, intake, quality, rollups
from daybook.session import new_work_dir
from daybook.sources import Tables
from daybook.sources.schemas import EXPENSES, TICKETS


def test_clean_tickets_law_and_rerun(spark):
    base = data_dir("odd")
    t = Tables.load(spark, base)
    out = new_work_dir(spark, "test_clean_tickets")
    quality.load_clean_tickets(t.tickets, t.products, out)
    clean = quality.read_loaded(spark, out, TICKETS)
    bad = quality.read_loaded(spark, out, TICKETS, quality.QUARANTINE)
    ids = {r[0] for r in t.tickets.select("sale_id").distinct().collect()}
    clean_ids = [r[0] for r in clean.select("sale_id").collect()]
    bad_ids = [r[0] for r in bad.select("sale_id").collect()]
    assert len(clean_ids) == len(set(clean_ids)) and len(bad_ids) == len(set(bad_ids))
    assert set(clean_ids) | set(bad_ids) == ids and not set(clean_ids) & set(bad_ids)
    assert set(r[0] for r in bad.select("rule").distinct().collect()) <= set(quality.TICKET_RULES)
    want = duck_rows(duck_for(base), quality.LOAD_CLEAN_TICKETS_SQL)
    assert {r["sale_id"] for r in want} == set(clean_ids)
    before = sorted(spark_rows(clean), key=lambda r: r["sale_id"])
    quality.load_clean_tickets(t.tickets, t.products, out)
    assert sorted(spark_rows(quality.read_loaded(spark, out, TICKETS)), key=lambda r: r["sale_id"]) == before


def test_clean_expenses_law(spark):
    base = data_dir("odd")
    t = Tables.load(spark, base)
    out = new_work_dir(spark, "test_clean_expenses")
    quality.load_clean_expenses(t.expenses, out)
    clean = quality.read_loaded(spark, out, EXPENSES).count()
    bad = quality.read_loaded(spark, out, EXPENSES, quality.QUARANTINE).count()
    assert clean + bad == t.expenses.count()
    want = duck_rows(duck_for(base), quality.LOAD_CLEAN_EXPENSES_SQL)
    assert clean == len(want)


def test_intake_writes_each_request_once(spark):
    base = data_dir("odd")
    t = Tables.load(spark, base)
    out = new_work_dir(spark, "test_intake")
    tables = f"{out}/tickets", f"{out}/rejected"
    t.tickets.write.parquet(tables[0])
    intake.write_intake(spark, t.sale_requests, t.products, *tables, f"{out}/finished")
    intake.write_intake(spark, t.sale_requests, t.products, *tables, f"{out}/finished")
    got = spark_rows(intake.read_intake(spark, *tables))
    want = duck_rows(duck_for(base), intake.INGEST_SALE_REQUESTS_SQL)
    assert_same_rows(got, want, ["request_id"])
    accepted = sum(row["status"] == "accepted" for row in got)
    assert spark.read.parquet(tables[0]).count() == t.tickets.count() + accepted


def test_incremental_rollup_equals_full_and_reruns_are_noops(spark):
    base = data_dir("odd")
    t = Tables.load(spark, base)
    store = new_work_dir(spark, "test_incremental")
    ends = rollups.slice_ends(t.tickets, days=240)
    after = None
    for until in ends:
        rollups.merge_ticket_slice(spark, t.tickets, store, after, until)
        after = until
    schema = day_product_rollup(distinct_sales(t.tickets, ROLLUP_SALE_COLUMNS)).schema
    got = spark_rows(rollups.read_rollup_store(spark, store, schema))
    rollups.merge_ticket_slice(spark, t.tickets, store, None, ends[0])
    rollups.merge_ticket_slice(spark, t.tickets, store, ends[0], ends[-1])
    again = spark_rows(rollups.read_rollup_store(spark, store, schema))
    key = lambda r: (r["sale_date"], r["product_id"])
    assert sorted(again, key=key) == sorted(got, key=key)
    want = duck_rows(duck_for(base), rollups.DAILY_PRODUCT_ROLLUP_SQL)
    assert_same_rows(got, want, ["sale_date", "product_id"])


def test_published_ledger_rewrites_only_changed_days(spark):
    base = data_dir("sf0.01")
    t = Tables.load(spark, base)
    out = new_work_dir(spark, "test_publish")
    first = rollups.publish_daily_ledger(spark, t.tickets, t.expenses, out)
    assert len(first) == daily.daily_ledger(t.tickets, t.expenses).count()
    assert rollups.publish_daily_ledger(spark, t.tickets, t.expenses, out) == []
    day = dt.date(2024, 6, 3)
    extra = t.tickets.filter(t.tickets.sale_date == day).limit(1).selectExpr(
        "sale_id + 100000000 AS sale_id", "product_id", "quantity", "unit_price", "total", "sale_date",
        "sale_ts", "created_at", "recorded_by", "notes")
    assert rollups.publish_daily_ledger(spark, t.tickets.unionByName(extra), t.expenses, out) == [day]


def test_ledger_published_from_the_maintained_summary(spark):
    base = data_dir("odd")
    t = Tables.load(spark, base)
    store = new_work_dir(spark, "test_publish_store")
    after = None
    for until in rollups.slice_ends(t.tickets, days=365):
        rollups.merge_ticket_slice(spark, t.tickets, store, after, until)
        after = until
    schema = day_product_rollup(distinct_sales(t.tickets, ROLLUP_SALE_COLUMNS)).schema
    out = new_work_dir(spark, "test_publish_from_store")
    per_day = rollups.sales_per_day_from_store(spark, store, schema)
    rollups.publish_daily_ledger(spark, None, t.expenses, out, per_day_sales=per_day)
    got = spark_rows(spark.read.parquet(out).select(*daily.LEDGER_COLUMNS))
    want = duck_rows(duck_for(base), daily.DAILY_LEDGER_SQL)
    assert_same_rows(got, want, ["day"])

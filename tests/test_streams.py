"""Stream jobs against the same figures computed in one batch, including
copies spread over files, late rows, restarts and replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import os

from builders import expense, frames, product, request, ticket
from compare import assert_same_rows, spark_rows
from daybook.operators.rollup import day_totals
from daybook.plans import daily, intake
from daybook.session import new_work_dir
from daybook.sources.schemas import PRODUCT_CHANGES
from daybook.streaming import catalog as cs
from daybook.streaming import requests as rs
from daybook.streaming import tickets as ts

UTC = dt.timezone.utc
D = dt.date(2024, 3, 4)


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _ticket_chunks():
    late = (dt.datetime(2024, 3, 20, 13, 0, tzinfo=UTC))
    first = [ticket(1, 1, 2, 1500, D), ticket(2, 2, 1, 4000, D, hour=9),
             ticket(3, 1, 1, 1500, D + dt.timedelta(days=1))]
    second = [ticket(2, 2, 1, 4000, D, hour=9),               # copy of a sale already landed
              ticket(4, 3, 5, 1000, D + dt.timedelta(days=1), hour=11),
              ticket(5, 1, 1, 1500, D - dt.timedelta(days=10), created=late)]   # late ticket
    third = [ticket(6, 2, 2, 4000, D + dt.timedelta(days=2), hour=20),
             ticket(6, 2, 2, 4000, D + dt.timedelta(days=2), hour=20),
             ticket(7, 9, 1, 2500, D + dt.timedelta(days=2), hour=5)]        # orphan product
    return first, second, third


def test_daily_stats_stream_equals_batch_across_restart(spark):
    work = new_work_dir(spark, "test_stream_stats")
    landing, store, ckpt = f"{work}/landing", f"{work}/store", f"{work}/checkpoint"
    first, second, third = _ticket_chunks()
    for chunk in (first, second):
        _land(frames(spark, tickets=chunk)[1], landing)
    ts.run_daily_stats(spark, landing, store, ckpt, max_files_per_trigger=1)
    _land(frames(spark, tickets=third)[1], landing)
    ts.run_daily_stats(spark, landing, store, ckpt, max_files_per_trigger=1)
    all_rows = frames(spark, tickets=first + second + third)[1]
    got = spark_rows(ts.read_daily_stats(spark, store))
    from daybook.operators.rollup import day_product_rollup
    from daybook.operators.sales import distinct_sales
    want = spark_rows(day_totals(day_product_rollup(distinct_sales(
        all_rows, ("sale_date", "product_id", "quantity", "unit_price", "total", "sale_ts"))))
        .select(*ts.DAILY_STATS_COLUMNS))
    assert_same_rows(got, want, ["sale_date"])


def test_replayed_batch_changes_nothing(spark):
    work = new_work_dir(spark, "test_stream_replay")
    store = f"{work}/store"
    first, second, _ = _ticket_chunks()
    handle = ts.day_product_handler(store)
    handle(frames(spark, tickets=first)[1], 0)
    handle(frames(spark, tickets=second)[1], 1)
    before = sorted(spark_rows(ts.read_daily_stats(spark, store)), key=lambda r: r["sale_date"])
    handle(frames(spark, tickets=second)[1], 1)
    after = sorted(spark_rows(ts.read_daily_stats(spark, store)), key=lambda r: r["sale_date"])
    assert before == after
    assert sum(r["transactions"] for r in after) == 5


def test_ledger_stream_equals_batch(spark):
    work = new_work_dir(spark, "test_stream_ledger")
    first, second, third = _ticket_chunks()
    exps = [expense(1, 2000, D), expense(2, 800, D + dt.timedelta(days=5), active=False),
            expense(3, 100000, D + dt.timedelta(days=2))]
    for chunk in (first, second, third):
        _land(frames(spark, tickets=chunk)[1], f"{work}/t")
    _land(frames(spark, expenses=exps)[2], f"{work}/e")
    ts.run_daily_ledger(spark, f"{work}/t", f"{work}/e", f"{work}/store", f"{work}/ckpt", 1)
    got = spark_rows(ts.read_ledger(spark, f"{work}/store"))
    _, tix, ex, _ = frames(spark, tickets=first + second + third, expenses=exps)
    want = spark_rows(daily.daily_ledger(tix, ex))
    assert_same_rows(got, want, ["day"])


def test_intake_stream_catches_late_retries_and_restarts(spark):
    work = new_work_dir(spark, "test_stream_intake")
    landing = f"{work}/landing"
    at = dt.datetime(2024, 3, 4, 13, 0, tzinfo=UTC)
    prods = [product(1, "A", price=6000), product(2, "B", active=False)]
    first = [request(1, 1, 2, at), request(2, 2, 1, at), request(3, None, 1, at)]
    second = [request(1, 1, 2, at, at + dt.timedelta(days=2)),     # retry two days later
              request(4, 1, None, at + dt.timedelta(hours=1))]
    third = [request(4, 1, None, at + dt.timedelta(hours=1), at + dt.timedelta(days=3)),
             request(5, 1, 90, at + dt.timedelta(hours=2))]
    p = frames(spark, products=prods)[0]
    for chunk in (first, second):
        _land(frames(spark, requests=chunk)[3], landing)
    rs.run_intake(spark, landing, p, f"{work}/store", f"{work}/ckpt", max_files_per_trigger=1)
    _land(frames(spark, requests=third)[3], landing)
    rs.run_intake(spark, landing, p, f"{work}/store", f"{work}/ckpt", max_files_per_trigger=1)
    assessed = spark_rows(rs.read_assessed(spark, f"{work}/store"))
    want = spark_rows(intake.ingest_sale_requests(frames(spark, requests=first + second + third)[3], p))
    assert_same_rows(assessed, want, ["request_id"])
    dedup = spark_rows(rs.read_requests(spark, f"{work}/store"))
    assert sorted(r["request_id"] for r in dedup) == [1, 2, 3, 4, 5]
    first_seen = {r["request_id"]: r["received_at"] for r in dedup}[1]
    assert first_seen == (at + dt.timedelta(seconds=1)).replace(tzinfo=None)
    outcomes = {(r["request_day"], r["outcome"]): r["requests"]
                for r in spark_rows(rs.read_outcomes(spark, f"{work}/store"))}
    assert sum(outcomes.values()) == 5 and outcomes[(D, "accepted")] == 2


def test_off_hours_alerts_count_exact_replays_once(spark):
    work = new_work_dir(spark, "test_stream_alerts")
    at = dt.datetime(2024, 3, 4, 20, 0, tzinfo=UTC)          # 15:00 local
    inside = dt.datetime(2024, 3, 4, 13, 0, tzinfo=UTC)      # 08:00 local
    rows = [request(1, 1, 1, at, at), request(1, 1, 1, at, at), request(1, 1, 1, at, at + dt.timedelta(hours=1)),
            request(2, 1, 1, inside, inside)]
    _land(frames(spark, requests=rows)[3], f"{work}/landing")
    rs.run_off_hours_alerts(spark, f"{work}/landing", f"{work}/alerts", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/alerts").collect()
    assert len(got) == 2 and {r["received_hour"] for r in got} == {15, 16}


def _intake_results(spark, store):
    return [sorted(spark_rows(read(spark, store)), key=str)
            for read in (rs.read_assessed, rs.read_requests, rs.read_outcomes)]


def test_replayed_intake_batch_repeats_nothing(spark):
    work = new_work_dir(spark, "test_intake_replay")
    at = dt.datetime(2024, 3, 4, 13, 0, tzinfo=UTC)
    p = frames(spark, products=[product(1, "A", price=6000)])[0]
    for chunk in ([request(1, 1, 2, at), request(2, 9, 1, at)],
                  [request(1, 1, 2, at, at + dt.timedelta(days=1)), request(3, 1, 1, at + dt.timedelta(hours=2))]):
        _land(frames(spark, requests=chunk)[3], f"{work}/landing")
        rs.run_intake(spark, f"{work}/landing", p, f"{work}/store", f"{work}/ckpt")
    before = _intake_results(spark, f"{work}/store")
    assert {r["request_id"] for r in before[0]} == {1, 2, 3} and len(before[0]) == 3
    # As if the job had stopped before it could note that the second batch was done.
    for name in ("1", ".1.crc"):
        os.remove(f"{work}/ckpt/commits/{name}")
    rs.run_intake(spark, f"{work}/landing", p, f"{work}/store", f"{work}/ckpt")
    assert _intake_results(spark, f"{work}/store") == before


def test_new_checkpoint_on_a_kept_store_takes_only_new_requests(spark):
    work = new_work_dir(spark, "test_intake_checkpoint")
    at = dt.datetime(2024, 3, 4, 13, 0, tzinfo=UTC)
    p = frames(spark, products=[product(1, "A", price=6000)])[0]
    for rid, checkpoint in ((1, "first"), (2, "second"), (3, "second")):
        _land(frames(spark, requests=[request(rid, 1, 2, at)])[3], f"{work}/landing")
        rs.run_intake(spark, f"{work}/landing", p, f"{work}/store", f"{work}/{checkpoint}")
    assert sorted(r["request_id"] for r in spark_rows(rs.read_requests(spark, f"{work}/store"))) == [1, 2, 3]
    assert sum(r["requests"] for r in spark_rows(rs.read_outcomes(spark, f"{work}/store"))) == 3


def test_requests_are_remembered_on_disk(spark):
    work = new_work_dir(spark, "test_disk_state")
    rows = frames(spark, requests=[request(1, 1, 1, dt.datetime(2024, 3, 4, 20, tzinfo=UTC))])[3]
    _land(rows, f"{work}/landing")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    rs.run_intake(spark, f"{work}/landing", frames(spark)[0], f"{work}/store", f"{work}/intake")
    rs.run_off_hours_alerts(spark, f"{work}/landing", f"{work}/alerts", f"{work}/alerts_log")
    for checkpoint in ("intake", "alerts_log"):
        with open(f"{work}/{checkpoint}/offsets/0") as offsets:
            assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_empty_landing_folders_give_empty_results(spark):
    work = new_work_dir(spark, "test_empty_streams")
    goods, sales, costs, asked = frames(spark, [product(1, "A")])
    changes = spark.createDataFrame([], PRODUCT_CHANGES)
    for name, frame in (("t", sales), ("e", costs), ("r", asked), ("c", changes)):
        frame.limit(0).write.parquet(f"{work}/{name}")
    ts.run_daily_stats(spark, f"{work}/t", f"{work}/1", f"{work}/c1")
    ts.run_daily_stats_approx(spark, f"{work}/t", f"{work}/2", f"{work}/c2")
    ts.run_hourly_profile(spark, f"{work}/t", f"{work}/3", f"{work}/c3")
    ts.run_daily_ledger(spark, f"{work}/t", f"{work}/e", f"{work}/4", f"{work}/c4")
    rs.run_intake(spark, f"{work}/r", goods, f"{work}/5", f"{work}/c5")
    rs.run_off_hours_alerts(spark, f"{work}/r", f"{work}/6", f"{work}/c6")
    cs.run_catalog_changes(spark, f"{work}/c", goods, sales, f"{work}/7", f"{work}/c7")
    results = [ts.read_daily_stats(spark, f"{work}/1"), ts.read_daily_stats_approx(spark, f"{work}/2"),
               ts.read_hourly_profile(spark, f"{work}/3"), ts.read_ledger(spark, f"{work}/4"),
               rs.read_requests(spark, f"{work}/5"), rs.read_assessed(spark, f"{work}/5"),
               rs.read_outcomes(spark, f"{work}/5"), rs.read_alerts(spark, f"{work}/6"),
               cs.read_outcomes(spark, f"{work}/7")]
    assert [frame.count() for frame in results] == [0] * len(results)
    assert spark_rows(cs.read_catalog(spark, f"{work}/7", goods)) == spark_rows(goods)

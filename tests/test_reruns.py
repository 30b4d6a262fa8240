"""Second runs into the same place, late submissions and retries."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from builders import expense, frames, product, request, ticket
from daybook.plans import comparison, intake, quality, rollups
from daybook.session import new_work_dir
from daybook.sources.schemas import TICKETS
from daybook.streaming import requests as rs

UTC = dt.timezone.utc
D = dt.date(2024, 3, 4)


def test_a_day_gone_from_the_inputs_leaves_the_ledger(spark):
    sales = [ticket(1, 1, 1, 2000, D), ticket(2, 1, 1, 3000, D + dt.timedelta(days=1))]
    _, both, costs, _ = frames(spark, tickets=sales, expenses=[expense(1, 500, D)])
    _, one, _, _ = frames(spark, tickets=sales[:1])
    path = new_work_dir(spark, "test_ledger")
    rollups.publish_daily_ledger(spark, both, costs, path)
    rollups.publish_daily_ledger(spark, one, costs, path)
    assert [str(r.day) for r in spark.read.parquet(path).collect()] == [str(D)]


def test_a_corrected_catalog_moves_a_sale_to_the_clean_side(spark):
    few, sales, _, _ = frames(spark, [product(1, "A")], [ticket(1, 1, 1, 2000, D), ticket(2, 2, 1, 2000, D)])
    full, _, _, _ = frames(spark, [product(1, "A"), product(2, "B")])
    out = new_work_dir(spark, "test_clean")
    quality.load_clean_tickets(sales, few, out)
    quality.load_clean_tickets(sales, full, out)
    stored = spark.read.parquet(out).groupBy("sale_id").count().collect()
    assert {(r.sale_id, r["count"]) for r in stored} == {(1, 1), (2, 1)}
    assert quality.read_loaded(spark, out, TICKETS).count() == 2


def test_intakes_and_tills_share_a_table_without_sharing_ids(spark):
    noon = dt.datetime(2024, 3, 4, 15, tzinfo=UTC)
    goods, sold, _, asked = frames(spark, [product(1, "A")], [ticket(8, 1, 1, 2000, D)],
                                   requests=[request(7, 1, 1, noon)])
    _, sold_later, _, later = frames(spark, tickets=[ticket(9, 1, 1, 2000, D)], requests=[request(5, 1, 1, noon)])
    out = new_work_dir(spark, "test_intake_ids")
    tables = f"{out}/tickets", f"{out}/rejected"
    for sales, batch in ((sold, asked), (sold_later, later), (None, asked)):
        if sales:
            sales.write.mode("append").parquet(tables[0])
        intake.write_intake(spark, batch, goods, *tables, f"{out}/finished")
    ids = [r.sale_id for r in spark.read.schema(TICKETS).parquet(tables[0]).collect()]
    assert len(ids) == len(set(ids)) == 4 and {8, 9} < set(ids)


def test_a_voided_sale_stays_away_when_its_request_is_sent_again(spark):
    noon = dt.datetime(2024, 3, 4, 15, tzinfo=UTC)
    goods, _, _, asked = frames(spark, [product(1, "A")], requests=[request(7, 1, 1, noon), request(8, 1, 1, noon)])
    out = new_work_dir(spark, "test_voided")
    tables = f"{out}/rejected", f"{out}/finished"
    intake.write_intake(spark, asked, goods, f"{out}/tickets", *tables)
    (spark.read.schema(TICKETS).parquet(f"{out}/tickets").filter(f"sale_id <> {intake.SUBMITTED_SALE_IDS + 7}")
     .write.parquet(f"{out}/left"))
    for _ in range(2):
        intake.write_intake(spark, asked, goods, f"{out}/left", *tables)
    assert [r.request_id for r in intake.read_intake(spark, f"{out}/left", tables[0]).collect()] == [8]


def test_a_run_that_broke_off_is_completed(spark):
    noon = dt.datetime(2024, 3, 4, 15, tzinfo=UTC)
    goods, _, _, asked = frames(spark, [product(1, "A")], requests=[
        request(7, 1, 1, noon), request(8, 1, 0, noon), request(9, 2, 1, noon)])
    out = new_work_dir(spark, "test_broken_off")
    tables = f"{out}/tickets", f"{out}/rejected"
    # As if the first run had stopped after the sales, before refusals and the record.
    intake.new_ticket_rows(intake.assess(asked, goods)).write.parquet(tables[0])
    for _ in range(2):
        intake.write_intake(spark, asked, goods, *tables, f"{out}/finished")
    assert sorted(r.request_id for r in intake.read_intake(spark, *tables).collect()) == [7, 8, 9]


def test_a_batch_of_refused_requests_reads_back(spark):
    goods, _, _, asked = frames(spark, requests=[request(7, 1, 1, dt.datetime(2024, 3, 4, 15, tzinfo=UTC))])
    out = new_work_dir(spark, "test_refused")
    tables = f"{out}/tickets", f"{out}/rejected"
    for _ in range(2):
        intake.write_intake(spark, asked, goods, *tables, f"{out}/finished")
    asked.write.parquet(f"{out}/landing")
    assert rs.read_assessed(spark, f"{out}/store").collect() == []
    rs.run_intake(spark, f"{out}/landing", goods, f"{out}/store", f"{out}/log", ("assessed",))
    for stored in (intake.read_intake(spark, *tables), rs.read_assessed(spark, f"{out}/store")):
        (row,) = stored.collect()
        assert (row.request_id, row.status, row.reason) == (7, "rejected", "product_not_found")


def test_late_alerts_and_bare_retries(spark):
    night = dt.datetime(2024, 3, 4, 2, tzinfo=UTC)
    rows = [[request(1, 1, 1, night)], [request(2, 1, 1, night + dt.timedelta(hours=1))],
            [request(3, 1, 1, night - dt.timedelta(hours=4)),
             (1, 1, 1, None, night + dt.timedelta(days=1), "Sistema", None)]]
    goods, _, _, _ = frames(spark, [product(1, "A")])
    work = new_work_dir(spark, "test_late")
    for files in rows:
        frames(spark, requests=files)[3].coalesce(1).write.mode("append").parquet(f"{work}/landing")
        rs.run_off_hours_alerts(spark, f"{work}/landing", f"{work}/alerts", f"{work}/alerts_log", 1)
        rs.run_intake(spark, f"{work}/landing", goods, f"{work}/store", f"{work}/log", ("requests",), 1)
    alerts = spark.read.parquet(f"{work}/alerts").collect()
    assert sorted(r.request_id for r in alerts) == [1, 1, 2, 3]
    assert sorted(r.request_id for r in rs.read_requests(spark, f"{work}/store").collect()) == [1, 2, 3]


def test_no_tickets_break_no_rule(spark):
    goods, sales, costs, _ = frames(spark)
    assert {r.violations for r in quality.check_integrity(sales, goods, costs).collect()} == {0}


def test_a_gap_of_exactly_five_points_is_no_insight(spark, monkeypatch):
    row = spark.createDataFrame([(11.3, 0.0, 16.3), (11.3, 0.0, 16.31)], "r double, a double, t double")
    monkeypatch.setattr(comparison, "_pct_row", lambda *_: row)
    got = [r.insight for r in comparison.comparison_insights(None, D).collect()]
    assert got.count("more_customers_lower_spend") == 1


def test_a_local_session_needs_no_checkpoint_setting(tmp_path):
    code = ("from daybook.session import build_session, new_work_dir\n"
            "spark = build_session('local[1]')\n"
            "path = new_work_dir(spark, 'x')\n"
            "spark.range(3).checkpoint().write.parquet(path)\n"
            "assert spark.read.parquet(path).count() == 3\n")
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, timeout=120)

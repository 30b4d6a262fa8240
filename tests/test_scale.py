"""Behaviour that matters at scale, checked on small data: joins without a
broadcast, hot keys, and roll-ups of stored summaries."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, duck_rows, spark_rows
from conftest import data_dir, duck_for
from daybook.plans import daily, periods, products
from daybook.session import new_work_dir
from daybook.sources import Tables
from daybook.streaming import tickets as ts

AS_OF = dt.date(2024, 12, 30)


def test_reports_without_any_broadcast(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    expected = {
        "ranking": spark_rows(products.product_ranking(t.tickets, t.products, AS_OF)),
        "report": spark_rows(daily.daily_product_report(t.tickets, t.products, AS_OF)),
        "history": spark_rows(daily.price_history(t.tickets, t.products)),
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        ranking = products.product_ranking(t.tickets, t.products, AS_OF)
        report = daily.daily_product_report(t.tickets, t.products, AS_OF)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert_same_rows(spark_rows(ranking), expected["ranking"], ["product_id"])
        assert_same_rows(spark_rows(report), expected["report"], ["product_id"])
        assert_same_rows(spark_rows(daily.price_history(t.tickets, t.products)), expected["history"],
                         ["product_id", "unit_price"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_hot_copies_and_hot_product(spark):
    base = data_dir("sf0.01")
    t = Tables.load(spark, base)
    n = t.tickets.count()
    one = t.tickets.filter("sale_id = 1")
    hot_copies = one.crossJoin(spark.range(n // 2).select()).select(*t.tickets.columns)
    hot_product = (t.tickets.filter("sale_date = DATE '2024-06-03'")
                   .selectExpr("sale_id + 10000000 AS sale_id", "18 AS product_id", "quantity",
                               "unit_price", "total", "sale_date", "sale_ts", "created_at",
                               "recorded_by", "notes"))
    skewed = t.tickets.unionByName(hot_copies).unionByName(hot_product)
    got = spark_rows(daily.daily_ledger(skewed, t.expenses))
    plan = daily.daily_ledger(skewed, t.expenses)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate(keys=[") >= 4
    out = new_work_dir(spark, "test_skew")
    skewed.write.parquet(out)
    con = duck_for(base)
    local = out[len("file:"):] if out.startswith("file:") else out
    con.execute(f"CREATE VIEW skewed AS SELECT * FROM read_parquet('{local}/*.parquet')")
    want = duck_rows(con, daily.DAILY_LEDGER_SQL.replace("FROM tickets", "FROM skewed"))
    assert_same_rows(got, want, ["day"])


def test_clock_hour_windows_roll_up_to_the_hour_profile(spark):
    t = Tables.load(spark, data_dir("odd"))
    work = new_work_dir(spark, "test_hour_rollup")
    ts.hour_product_handler(f"{work}/store")(t.tickets, 0)
    windows = ts.read_hourly_profile(spark, f"{work}/store")
    by_hour = {r["hour"]: r for r in spark_rows(ts.hourly_from_windows(windows))}
    direct = {r["hour"]: r for r in spark_rows(periods.hourly_profile(t.tickets, dt.date(2000, 1, 1)))}
    assert set(by_hour) == set(direct)
    for hour, row in direct.items():
        assert (by_hour[hour]["transactions"], by_hour[hour]["units"], by_hour[hour]["revenue"]) == \
            (row["transactions"], row["units"], row["revenue"])

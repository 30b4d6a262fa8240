"""Sources other than parquet, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from daybook.plans import daily, periods, products, quality
from daybook.session import new_work_dir
from daybook.sources import Tables, read_csv_table
from daybook.sources.schemas import TICKETS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_export_reads_like_parquet(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    out = new_work_dir(spark, "test_csv")
    sample = t.tickets.filter("sale_date >= DATE '2024-12-01'")
    (sample.write.option("header", "true")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(out))
    back = read_csv_table(spark, out, "tickets")
    assert back.schema == TICKETS
    exact = [c for c in TICKETS.names if c not in ("recorded_by", "notes")]
    assert back.select(exact).exceptAll(sample.select(exact)).count() == 0
    assert sample.select(exact).exceptAll(back.select(exact)).count() == 0


def test_window_filters_reach_the_scan(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    plan = _plan(periods.daily_trend(t.tickets, dt.date(2024, 12, 30)))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2024-12-24)" in plan
    assert "ReadSchema: struct<sale_id:bigint,product_id:bigint,quantity:int,total:decimal(10,2),sale_date:date>" in plan


def test_reports_stay_in_the_jvm(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    d = dt.date(2024, 12, 30)
    for df in (daily.daily_ledger(t.tickets, t.expenses), products.product_ranking(t.tickets, t.products, d),
               periods.dashboard_kpis(t.tickets, t.expenses, d), quality.off_hours_sales(t.tickets)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_only_the_catalog_is_broadcast_raw(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    plan = _plan(daily.sales_of_day(t.tickets, t.products, dt.date(2024, 12, 30)))
    broadcast = plan[plan.index("BroadcastExchange"):]
    assert "products.parquet" in broadcast.split("\n", 3)[-1] or "products" in broadcast
    assert "tickets.parquet" not in broadcast.split("BroadcastExchange")[1].split("\n")[1]


def test_sales_store_removes_the_dedup_shuffle(spark):
    from compare import assert_same_rows, spark_rows
    from daybook.sources.store import open_sales_store, write_sales_store
    t = Tables.load(spark, data_dir("odd"))
    path = new_work_dir(spark, "test_store")
    write_sales_store(t.tickets, path, 4, table="test_sales_store")
    spark.sql("DROP TABLE test_sales_store")
    store = open_sales_store(spark, path, 4, table="test_sales_store")
    ledger = daily.daily_ledger(store, t.expenses)
    plan = _plan(ledger)
    assert "Bucketed: true" in plan
    assert "hashpartitioning(sale_id" not in plan.replace(" ", "") and "Exchange hashpartitioning(quantity" not in plan
    assert_same_rows(spark_rows(ledger), spark_rows(daily.daily_ledger(t.tickets, t.expenses)), ["day"])


def test_reports_over_csv_exports(spark):
    from compare import assert_same_rows, spark_rows
    t = Tables.load(spark, data_dir("sf0.01"))
    base = new_work_dir(spark, "test_csv_tables")
    for name in ("products", "tickets"):
        (getattr(t, name).write.option("header", "true")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{base}/{name}.csv"))
    csv = Tables.load(spark, base, format="csv")
    d = dt.date(2024, 12, 30)
    assert_same_rows(spark_rows(products.product_ranking(csv.tickets, csv.products, d)),
                     spark_rows(products.product_ranking(t.tickets, t.products, d)), ["product_id"])

"""Streams over tickets (and expenses) kept as summaries partitioned by month.

Each micro-batch is handled by ``foreachBatch``:

1. copies of a sale inside the batch collapse (distinct rows);
2. sale ids merged by an earlier batch are dropped, using the log of merged
   sale ids partitioned by arrival day (copies share created_at, so a batch
   reads only the arrival days it covers); late tickets are never dropped;
3. the batch's figures are folded into the summary, rewriting only the months
   it touches, stamped with the batch id so a replayed batch changes nothing.

State therefore lives in tables in the shared folder (summary rows bounded by
days x products, plus the append-only log of merged ids), and a restart from
the checkpoint neither loses nor double counts a ticket. The
summaries hold exactly what the batch reports need, so the final figures equal
the same figures computed in one batch over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import sum_money
from daybook.operators.rollup import combine_rollup, day_product_rollup, day_totals
from daybook.operators.summary import read_summary, stream_merge_id, unseen_rows, upsert_days
from daybook.plans.daily import ledger_rows
from daybook.sources.sinks import write_partitioned
from daybook.streaming.sources import read_stream, run_available

SALE_COLUMNS = ("sale_date", "product_id", "quantity", "unit_price", "total", "sale_ts")

DAILY_STATS_COLUMNS = ("sale_date", "transactions", "units", "revenue", "min_total", "max_total",
                       "first_sale_ts", "last_sale_ts", "distinct_products")


def _fresh_sales(batch: DataFrame, store: str, merge_id: int) -> DataFrame:
    rows = (batch.select("sale_id", *SALE_COLUMNS, "created_at",
                         F.to_date("created_at").alias("arrival_day"))
            .distinct())
    fresh = unseen_rows(batch.sparkSession, rows, f"{store}/merged_sales", "sale_id",
                        "arrival_day", merge_id, time_col="created_at")
    return fresh.drop("arrival_day", "created_at")


def _start(stream: DataFrame, handler, checkpoint: str, name: str):
    return (stream.writeStream.queryName(name).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ------------------------------------------------------------ daily figures

def day_product_handler(store: str):
    """foreachBatch handler folding tickets into the day x product summary."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_id = stream_merge_id(batch, batch_id)
        fresh = _fresh_sales(batch, store, merge_id)
        upsert_days(batch.sparkSession, day_product_rollup(fresh), f"{store}/summary", "sale_date",
                    combine_rollup, merge_id)
    return handle


def run_daily_stats(spark: SparkSession, source: str, store: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Drain the ticket files under ``source`` into the day x product summary."""
    stream = read_stream(spark, source, "tickets", max_files_per_trigger)
    run_available(_start(stream, day_product_handler(store), checkpoint, "daily_stats"))


def read_daily_stats(spark: SparkSession, store: str) -> DataFrame:
    """Per-day figures derived from the stored day x product summary."""
    schema = _rollup_schema(spark)
    days = day_totals(read_summary(spark, f"{store}/summary", schema))
    return days.select(*DAILY_STATS_COLUMNS)


def _rollup_schema(spark: SparkSession):
    from daybook.sources.schemas import TICKETS
    empty = spark.createDataFrame([], TICKETS)
    return day_product_rollup(empty.select(*SALE_COLUMNS)).schema


# -------------------------------------------------------- approximate daily

def _combine_day_sketches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.hll_union_agg("products_sketch").alias("products_sketch"))


def day_sketch_handler(store: str, lg_config_k: int = 14):
    """foreachBatch handler keeping exact day sums and a distinct-product sketch per day."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_id = stream_merge_id(batch, batch_id)
        fresh = _fresh_sales(batch, store, merge_id)
        delta = fresh.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("bigint").alias("units"),
            sum_money("total").alias("revenue"),
            F.hll_sketch_agg("product_id", lg_config_k).alias("products_sketch"))
        upsert_days(batch.sparkSession, delta, f"{store}/summary", "sale_date",
                    _combine_day_sketches, merge_id)
    return handle


def run_daily_stats_approx(spark: SparkSession, source: str, store: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, source, "tickets", max_files_per_trigger)
    run_available(_start(stream, day_sketch_handler(store), checkpoint, "daily_stats_approx"))


def read_daily_stats_approx(spark: SparkSession, store: str) -> DataFrame:
    from pyspark.sql.types import (BinaryType, DateType, DecimalType, LongType, StructField,
                                   StructType)
    schema = StructType([
        StructField("sale_date", DateType()), StructField("transactions", LongType()),
        StructField("units", LongType()), StructField("revenue", DecimalType(20, 2)),
        StructField("products_sketch", BinaryType())])
    days = read_summary(spark, f"{store}/summary", schema)
    return days.select("sale_date", "transactions", "units", "revenue",
                       F.hll_sketch_estimate("products_sketch").cast("bigint")
                       .alias("approx_distinct_products"))


# ------------------------------------------------------------- hourly profile

def _hour_keys(rows: DataFrame) -> DataFrame:
    start = F.date_trunc("HOUR", F.col("sale_ts")).cast("timestamp_ntz")
    return rows.withColumn("window_start", start).withColumn("window_day", F.to_date(start))


def _combine_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_day", "window_start", "product_id").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"))


def hour_product_handler(store: str):
    """foreachBatch handler folding tickets into the clock-hour x product summary."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_id = stream_merge_id(batch, batch_id)
        fresh = _hour_keys(_fresh_sales(batch, store, merge_id))
        delta = fresh.groupBy("window_day", "window_start", "product_id").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("bigint").alias("units"),
            sum_money("total").alias("revenue"))
        upsert_days(batch.sparkSession, delta, f"{store}/summary", "window_day", _combine_hours,
                    merge_id)
    return handle


def run_hourly_profile(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, source, "tickets", max_files_per_trigger)
    run_available(_start(stream, hour_product_handler(store), checkpoint, "hourly_profile"))


def read_hourly_profile(spark: SparkSession, store: str) -> DataFrame:
    from pyspark.sql.types import (DateType, DecimalType, LongType, StructField, StructType,
                                   TimestampNTZType)
    schema = StructType([
        StructField("window_day", DateType()), StructField("window_start", TimestampNTZType()),
        StructField("product_id", LongType()), StructField("transactions", LongType()),
        StructField("units", LongType()), StructField("revenue", DecimalType(20, 2))])
    rows = read_summary(spark, f"{store}/summary", schema)
    return rows.groupBy("window_start").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("distinct_products"))


def hourly_from_windows(windows: DataFrame) -> DataFrame:
    """Roll clock-hour windows up into the hour-of-day profile (0-23)."""
    return windows.groupBy(F.hour("window_start").alias("hour")).agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"))


# --------------------------------------------------------------- the ledger

def _as_ledger_input(tickets: DataFrame, expenses: DataFrame) -> DataFrame:
    """Tickets and expenses in one stream shape, tagged by ``kind``."""
    t = tickets.select(
        F.lit("t").alias("kind"), "sale_id", "product_id", "quantity", "unit_price", "total",
        "sale_date", "sale_ts", F.lit(None).cast("bigint").alias("expense_id"),
        F.lit(None).cast("decimal(10,2)").alias("amount"), F.lit(None).cast("boolean").alias("active"),
        "created_at")
    e = expenses.select(
        F.lit("e").alias("kind"), F.lit(None).cast("bigint").alias("sale_id"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(10,2)").alias("unit_price"),
        F.lit(None).cast("decimal(10,2)").alias("total"),
        F.col("expense_date").alias("sale_date"), F.lit(None).cast("timestamp_ntz").alias("sale_ts"),
        "expense_id", "amount", "active", "created_at")
    return t.unionByName(e)


def _combine_expense_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(
        sum_money("expenses").alias("expenses"),
        F.sum("expense_rows").cast("bigint").alias("expense_rows"))


def ledger_handler(store: str):
    """foreachBatch handler keeping ticket and expense summaries and the ledger table.

    The ledger table holds one row per day, partitioned by month: a batch
    recomputes the rows of every month it touched from the two summaries and
    replaces those month partitions, so days updated by late rows are current
    and a replayed batch writes the same rows again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_id = stream_merge_id(batch, batch_id)
        touched = []
        sales = batch.filter(F.col("kind") == "t")
        fresh = _fresh_sales(sales, store, merge_id)
        touched += upsert_days(spark, day_product_rollup(fresh), f"{store}/sales_summary",
                               "sale_date", combine_rollup, merge_id)
        spend = (batch.filter(F.col("kind") == "e")
                 .select("expense_id", F.col("sale_date").alias("day"), "amount", "active",
                         "created_at", F.to_date("created_at").alias("arrival_day")).distinct())
        spend = unseen_rows(spark, spend, f"{store}/merged_expenses", "expense_id", "arrival_day",
                            merge_id, time_col="created_at")
        delta = spend.groupBy("day").agg(
            sum_money(F.when(F.col("active") == F.lit(True), F.col("amount"))).alias("expenses"),
            F.count(F.lit(1)).alias("expense_rows"))
        touched += upsert_days(spark, delta, f"{store}/expense_summary", "day",
                               _combine_expense_days, merge_id)
        months = sorted({d.replace(day=1) for d in touched if d is not None})
        if months:
            rows = _ledger_for_months(spark, store, months).withColumn(
                "ledger_month", F.trunc("day", "MM"))
            write_partitioned(rows.checkpoint(), f"{store}/ledger", ["ledger_month"])
    return handle


def _expense_schema():
    from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType
    return StructType([StructField("day", DateType()), StructField("expenses", DecimalType(20, 2)),
                       StructField("expense_rows", LongType())])


def _summary_for_months(spark: SparkSession, path: str, schema, months: list) -> DataFrame:
    """Stored summary rows of the given months (partition pruned)."""
    from pyspark.sql.types import DateType, StructField, StructType
    from daybook.operators.summary import SUMMARY_MONTH, read_if_present
    with_month = StructType(list(schema.fields) + [StructField(SUMMARY_MONTH, DateType())])
    rows = read_if_present(spark, path, with_month)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.filter(F.col(SUMMARY_MONTH).isin(months)).select(*schema.names)


def _ledger_for_months(spark: SparkSession, store: str, months: list) -> DataFrame:
    """Ledger rows of every day of ``months`` from the two stored summaries."""
    sales = _summary_for_months(spark, f"{store}/sales_summary", _rollup_schema(spark), months)
    spend = _summary_for_months(spark, f"{store}/expense_summary", _expense_schema(), months)
    per_day = day_totals(sales).withColumnRenamed("sale_date", "day")
    return ledger_rows(per_day, spend.select("day", "expenses"))


def run_daily_ledger(spark: SparkSession, ticket_source: str, expense_source: str, store: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain both landing folders into the ledger table at ``store/ledger``."""
    stream = _as_ledger_input(read_stream(spark, ticket_source, "tickets", max_files_per_trigger),
                              read_stream(spark, expense_source, "expenses", max_files_per_trigger))
    run_available(_start(stream, ledger_handler(store), checkpoint, "daily_ledger"))


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The ledger as of the last batch; empty before the first one."""
    from daybook.operators.summary import read_or_empty
    from daybook.plans.daily import LEDGER_COLUMNS
    schema = _ledger_for_months(spark, store, []).select(*LEDGER_COLUMNS).schema
    return read_or_empty(spark, f"{store}/ledger", schema).select(*LEDGER_COLUMNS)

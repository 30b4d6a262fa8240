"""Business days closed once from the live sales and voids, with corrections afterwards.

Sales and voids are one stream, keyed by sale on disk: a sale and its earliest void find
each other in whatever order they arrive, and copies of a sale are told by the same
state. Each micro-batch adds what it learnt to a table of movements by day. A day is
closed once both tables have moved on to a later day: its movements are added up and written,
those of the day's own sales as its closing and the others as corrections of earlier days.

A closed day is never written again. Should rows turn up for one after all, they are
booked on the first open day. A replayed batch finds what it had written by its stamp,
and writes the same again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.time import local_wall_time
from daybook.operators.summary import MERGED_BY, read_or_empty, stream_merge_id
from daybook.sources.sinks import write_partitioned
from daybook.streaming.sources import read_stream, run_available, state_on_disk

FIGURES = "booked_tickets bigint, cancelled_tickets bigint, units bigint, revenue decimal(20,2)"
BOOKINGS = f"sale_date date, booked_day date, {FIGURES}"
MOVEMENTS = f"{BOOKINGS}, booked_month date, {MERGED_BY} bigint"
PROGRESS = f"sales_day date, voids_day date, closed_day date, {MERGED_BY} bigint"


def _local_day(column: str):
    return F.to_date(local_wall_time(column))


def sale_states(tickets: DataFrame, voids: DataFrame) -> DataFrame:
    """What is known of each sale: the sale itself, its first void, and when either came in."""
    sales = tickets.select("sale_id", F.struct("sale_date", "created_at", "quantity", "total").alias("sale"))
    cancelled = voids.select("sale_id", F.col("requested_at").alias("void_at"))
    rows = sales.unionByName(cancelled, allowMissingColumns=True).withColumn("batch_time", F.current_timestamp())
    has_sale, has_void = F.col("sale").isNotNull(), F.col("void_at").isNotNull()
    return rows.groupBy("sale_id").agg(
        F.max("sale").alias("sale"), F.min("void_at").alias("void_at"), F.max("void_at").alias("last_void_at"),
        F.min(F.when(has_sale, F.col("batch_time"))).alias("sale_came"),
        F.min(F.when(has_void, F.col("batch_time"))).alias("void_came"),
        F.max("batch_time").alias("batch_time"))


def movements(states: DataFrame) -> DataFrame:
    """Bookings and cancellations that the latest batch adds, by sale day and booking day.

    A sale is booked on the later of its own day and the day it was stored. A void on
    that day or before takes the booking back; a later one is a cancellation on its own day.
    """
    sale_is_new = F.coalesce(F.col("sale_came") == F.col("batch_time"), F.lit(False))
    void_is_new = F.coalesce(F.col("void_came") == F.col("batch_time"), F.lit(False))
    booked_day = F.greatest("sale.sale_date", _local_day("sale.created_at"))
    void_day = _local_day("void_at")
    cancelled = F.col("sale").isNotNull() & F.col("void_at").isNotNull() & (sale_is_new | void_is_new)

    def movement(when, day, booked, cancelled_, sign):
        return F.when(when, F.struct(
            day.alias("booked_day"), F.lit(booked).alias("booked_tickets"), F.lit(cancelled_).alias("cancelled_tickets"),
            (F.col("sale.quantity") * sign).alias("units"), (F.col("sale.total") * sign).alias("revenue")))
    moves = F.array_compact(F.array(
        movement(sale_is_new, booked_day, 1, 0, 1),
        movement(cancelled & (void_day <= booked_day), booked_day, -1, 0, -1),
        movement(cancelled & (void_day > booked_day), void_day, 0, 1, -1)))
    return _added_up(states.select("sale.sale_date", F.explode(moves).alias("m")).select("sale_date", "m.*"))


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date", "booked_day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("booked_tickets", "cancelled_tickets", "units")],
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def closing_handler(store: str):
    """foreachBatch handler for ``sale_states``: note the movements, close the days that are over."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_id = stream_merge_id(batch, batch_id)
        sales_day, voids_day, closed = _progress(spark, store, merge_id)
        states = batch.checkpoint()
        new = movements(states)
        if closed is not None:
            new = _added_up(new.withColumn("booked_day", F.greatest("booked_day", F.lit(closed + dt.timedelta(days=1)))))
        write_partitioned(_stamped(new, merge_id).withColumn("booked_month", F.trunc("booked_day", "MM")),
                          f"{store}/movements", ["booked_month", MERGED_BY])
        seen = states.agg(F.max(_local_day("sale.created_at")), F.max(_local_day("last_void_at"))).first()
        sales_day, voids_day = (max(filter(None, pair), default=None) for pair in zip((sales_day, voids_day), seen))
        if sales_day and voids_day:
            over = min(sales_day, voids_day) - dt.timedelta(days=1)
            if closed is None or over > closed:
                _write_days(spark, store, closed, over, merge_id)
                closed = over
        _record(spark, store, sales_day, voids_day, closed, merge_id)
    return handle


def close_days(spark: SparkSession, store: str, through: dt.date | None = None) -> None:
    """Close all days up to ``through``, or all that have movements, without waiting for later rows."""
    sales_day, voids_day, closed = _progress(spark, store)
    through = through or read_or_empty(spark, f"{store}/movements", MOVEMENTS).agg(F.max("booked_day")).first()[0]
    if through is None or (closed is not None and through <= closed):
        return
    merge_id = int.from_bytes(hashlib.blake2b(f"close {through}".encode(), digest_size=8).digest(), "big", signed=True)
    _write_days(spark, store, closed, through, merge_id)
    _record(spark, store, sales_day, voids_day, through, merge_id)


def _progress(spark: SparkSession, store: str, merge_id: int | None = None) -> tuple:
    """The latest day of the sales and of the voids so far, and the last closed day.

    What an earlier attempt at the batch ``merge_id`` has noted does not count.
    """
    noted = read_or_empty(spark, f"{store}/progress", PROGRESS)
    if merge_id is not None:
        noted = noted.filter(F.col(MERGED_BY) != merge_id)
    return tuple(noted.agg(F.max("sales_day"), F.max("voids_day"), F.max("closed_day")).first())


def _record(spark: SparkSession, store: str, sales_day, voids_day, closed, merge_id: int) -> None:
    row = spark.createDataFrame([(sales_day, voids_day, closed, merge_id)], PROGRESS).coalesce(1)
    write_partitioned(row, f"{store}/progress", [MERGED_BY])


def _stamped(rows: DataFrame, merge_id: int) -> DataFrame:
    return rows.withColumn(MERGED_BY, F.lit(merge_id).cast("bigint"))


def _write_days(spark: SparkSession, store: str, after: dt.date | None, through: dt.date, merge_id: int) -> None:
    """Write closings and corrections of the days after ``after``, up to ``through``."""
    rows = read_or_empty(spark, f"{store}/movements", MOVEMENTS).filter(
        (F.col("booked_day") <= F.lit(through)) & (F.col("booked_month") <= F.lit(through)))
    if after is not None:
        rows = rows.filter((F.col("booked_day") > F.lit(after)) & (F.col("booked_month") >= F.lit(after.replace(day=1))))
    days = _stamped(_added_up(rows).filter("booked_tickets > 0 or cancelled_tickets > 0"), merge_id).checkpoint()
    write_partitioned(days.filter("sale_date = booked_day"), f"{store}/closings", [MERGED_BY])
    write_partitioned(days.filter("sale_date < booked_day"), f"{store}/corrections", [MERGED_BY])


def run_close_days(spark: SparkSession, tickets: str, voids: str, store: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Drain both landing folders; tickets land in the order they were stored, voids as requested."""
    states = sale_states(read_stream(spark, tickets, "tickets", max_files_per_trigger),
                         read_stream(spark, voids, "sale_voids", max_files_per_trigger))
    with state_on_disk(spark):
        query = (states.writeStream.queryName("close_days").outputMode("update").foreachBatch(closing_handler(store))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


def read_closings(spark: SparkSession, store: str) -> DataFrame:
    """The figures of each closed day as they were when it closed."""
    return read_or_empty(spark, f"{store}/closings", BOOKINGS).drop(MERGED_BY)


def read_corrections(spark: SparkSession, store: str) -> DataFrame:
    """What was booked later for days that had closed, by the day of the correction."""
    return read_or_empty(spark, f"{store}/corrections", BOOKINGS).drop(MERGED_BY)

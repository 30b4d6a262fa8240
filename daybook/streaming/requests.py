"""Streams over raw sale submissions.

Deduplication, intake and outcome counts share one pipeline. A streaming
aggregation keeps the earliest copy of each request id, together with the times of
the first and the latest micro-batch that brought one; where the two are equal, the
request is new, and only such rows go on. The state is keyed by request id and lies on
disk (RocksDB) with the changes saved to the checkpoint, so a retry is caught
however late it comes, and a batch costs the same however many requests came before it.
New requests are assessed against the static catalog snapshot, and every output of a
batch lands in its own ``merged_by=<batch>`` partitions written in overwrite mode, so a
batch replayed after a restart rewrites the same files and repeats nothing.

The ids of a checkpoint's requests are logged as well. They are read only by a run with
another checkpoint on the same store, whose own state does not know them.

Off-hours alerts are a stateless filter plus ``dropDuplicates`` on (request_id,
received_at) into a file sink, with the same kind of state. There is no watermark, so a
submission is alerted however late it arrives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.time import is_off_hours, local_wall_time
from daybook.operators.summary import MERGED_BY, read_if_present, read_or_empty, stream_merge_id, upsert_days
from daybook.plans.intake import ACCEPTED, ASSESSED_COLUMNS, REQUEST_COLUMNS, assess
from daybook.sources.schemas import ASSESSED_REQUESTS, SALE_REQUESTS
from daybook.sources.sinks import write_partitioned
from daybook.streaming.sources import read_stream, run_available, state_on_disk

#: The log of request ids, by the checkpoint whose run took them.
TAKEN = f"request_id bigint, checkpoint string, {MERGED_BY} bigint"
ALERTS = "request_id bigint, received_at timestamp, received_local timestamp_ntz, received_hour int"
OUTCOMES = "request_day date, outcome string, requests bigint"

OUTPUTS = ("requests", "assessed", "outcomes")


def _request_day(df: DataFrame) -> DataFrame:
    return df.withColumn("request_day", F.to_date(local_wall_time("requested_at")))


def _combine_outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_day", "outcome").agg(
        F.sum("requests").cast("bigint").alias("requests"))


def first_copies(stream: DataFrame) -> DataFrame:
    """The earliest copy of each request so far, with the first and latest batch that had one."""
    others = [c for c in REQUEST_COLUMNS if c != "request_id"]
    first = stream.withColumn("batch_time", F.current_timestamp()).groupBy("request_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("r"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("latest_batch"))
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in others], "first_batch", "latest_batch")


def intake_handler(store: str, products: DataFrame, outputs=OUTPUTS, checkpoint: str = ""):
    """foreachBatch handler for ``first_copies``: new requests, assessed and written once."""
    log = read_if_present(products.sparkSession, f"{store}/taken", TAKEN)
    others = None if log is None else log.filter(F.col("checkpoint") != _label(checkpoint)).select("request_id")
    if others is not None and others.isEmpty():
        others = None

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_id = stream_merge_id(batch, batch_id)
        fresh = _request_day(batch.filter("first_batch = latest_batch"))
        if others is not None:
            fresh = fresh.join(others, "request_id", "left_anti")
        fresh = fresh.checkpoint()
        write_partitioned(fresh.select("request_id", F.lit(_label(checkpoint)).alias("checkpoint"),
                                       F.lit(merge_id).cast("bigint").alias(MERGED_BY)),
                          f"{store}/taken", ["checkpoint", MERGED_BY])
        stamped = (fresh.withColumn(MERGED_BY, F.lit(merge_id).cast("bigint"))
                   .withColumn("request_month", F.trunc("request_day", "MM")))
        if "requests" in outputs:
            write_partitioned(stamped.select(*REQUEST_COLUMNS, "request_day", "request_month", MERGED_BY),
                              f"{store}/requests", ["request_month", MERGED_BY])
        if "assessed" in outputs or "outcomes" in outputs:
            assessed = assess(fresh, products).withColumn(
                "request_day", F.to_date(local_wall_time("requested_at"))).checkpoint()
            if "assessed" in outputs:
                for status, path in ((ACCEPTED, "accepted"), ("rejected", "rejected")):
                    part = (assessed.filter(F.col("status") == status)
                            .select(*ASSESSED_COLUMNS, "request_day")
                            .withColumn("request_month", F.trunc("request_day", "MM"))
                            .withColumn(MERGED_BY, F.lit(merge_id).cast("bigint")))
                    write_partitioned(part, f"{store}/{path}", ["request_month", MERGED_BY])
            if "outcomes" in outputs:
                delta = assessed.groupBy(
                    "request_day", F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("outcome")
                ).agg(F.count(F.lit(1)).alias("requests"))
                upsert_days(spark, delta, f"{store}/outcomes", "request_day", _combine_outcomes,
                            merge_id)
    return handle


def run_intake(spark: SparkSession, source: str, products: DataFrame, store: str, checkpoint: str,
               outputs=OUTPUTS, max_files_per_trigger: int | None = None) -> None:
    """Drain the submission files under ``source`` through the intake pipeline."""
    first = first_copies(read_stream(spark, source, "sale_requests", max_files_per_trigger))
    with state_on_disk(spark):
        query = (first.writeStream.queryName("intake").outputMode("update")
                 .foreachBatch(intake_handler(store, products, outputs, checkpoint))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


def _label(checkpoint: str) -> str:
    """A name for the checkpoint that can be part of a folder's name."""
    return hashlib.blake2b(checkpoint.rstrip("/").encode(), digest_size=8).hexdigest()


def read_requests(spark: SparkSession, store: str) -> DataFrame:
    """Deduplicated submissions: one row per request id, as stored."""
    return read_or_empty(spark, f"{store}/requests", SALE_REQUESTS).select(*REQUEST_COLUMNS)


def read_assessed(spark: SparkSession, store: str) -> DataFrame:
    """Accepted and rejected submissions written by the intake stream."""
    accepted, rejected = (read_or_empty(spark, f"{store}/{side}", ASSESSED_REQUESTS).select(*ASSESSED_COLUMNS)
                          for side in ("accepted", "rejected"))
    return accepted.unionByName(rejected)


def read_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Requests per local day and outcome."""
    return read_or_empty(spark, f"{store}/outcomes", OUTCOMES).select("request_day", "outcome", "requests")


def off_hours_alerts(stream: DataFrame) -> DataFrame:
    """Submissions received outside opening hours (local time), exact replays once."""
    local = local_wall_time("received_at")
    return (stream.select("request_id", "received_at", local.alias("received_local"))
            .withColumn("received_hour", F.hour("received_local").cast("int"))
            .filter(is_off_hours(F.col("received_hour")))
            .dropDuplicates(["request_id", "received_at"]))


def run_off_hours_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Append alerts to the parquet sink at ``sink`` (exactly once via the checkpoint)."""
    alerts = off_hours_alerts(read_stream(spark, source, "sale_requests", max_files_per_trigger))
    with state_on_disk(spark):
        query = (alerts.writeStream.queryName("off_hours_alerts").format("parquet")
                 .option("path", sink).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
    run_available(query)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts written so far."""
    return read_or_empty(spark, sink, ALERTS)

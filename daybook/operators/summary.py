"""Idempotent merges into stored summaries partitioned by month.

Incremental jobs and streaming micro-batches both fold new rows into a summary
table partitioned by month. Plain parquet has no MERGE, so a merge rewrites
only the month partitions it touches (dynamic partition overwrite) and stamps
every rewritten row with the id of the merge (``merged_by``). A merge that is
run again, e.g. a micro-batch replayed after a crash, finds its own stamp on
the months it already rewrote and leaves them alone, so it never counts a row
twice and never loses one. Merge ids need no order, but two merges must not share
one: ``stream_merge_id`` tells the batches of different stream queries apart.

Copies of the same input row arriving in different merges are screened by a
log of the keys already merged, partitioned by arrival day: copies share their
arrival time, so each merge reads only the one or two arrival days it covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.sinks import write_partitioned

MERGED_BY = "merged_by"


def stream_merge_id(batch: DataFrame, batch_id: int) -> int:
    """Merge id of a micro-batch, unique over all stream queries.

    A new checkpoint starts a new query whose batches count from 0 again. With the
    query's own id in it, the merge id does not repeat that of an older query
    that fed the same store. A replayed batch keeps its id.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None:
        return batch_id
    digest = hashlib.blake2b(f"{query}:{batch_id}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The parquet table at ``path`` read with ``schema``, or None if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The parquet table at ``path``, without rows if nothing is there yet."""
    stored = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def _in_values(column: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``df`` (bounded by the number of days)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def unseen_rows(spark: SparkSession, rows: DataFrame, log_path: str, key: str,
                part_col: str, merge_id: int, time_col: str | None = None) -> DataFrame:
    """Rows whose ``key`` no earlier merge has logged; logs them as merged by ``merge_id``.

    With ``time_col`` (a value every copy of a row shares, such as its arrival
    instant) the log is also read only within the [min, max] of this merge's
    values: log files are written sorted by it, so parquet statistics skip
    everything outside the merge's time span and the lookup stays the size of
    the merge, not of the day.

    The returned frame is checkpointed, so it is the same frame whether or not
    this merge's own log rows were already written by an earlier attempt.
    """
    rows = rows.persist()
    parts = touched_values(rows, part_col)
    if not parts:
        return rows
    cols = [key, part_col] + ([time_col] if time_col else [])
    log_schema = rows.select(*cols).withColumn(MERGED_BY, F.lit(0).cast("bigint")).schema
    logged = read_if_present(spark, log_path, log_schema)
    fresh = rows
    if logged is not None:
        earlier = logged.filter(_in_values(part_col, parts) & (F.col(MERGED_BY) != merge_id))
        if time_col:
            lo, hi, nulls = rows.agg(F.min(time_col), F.max(time_col),
                                     F.count_if(F.col(time_col).isNull())).first()
            span = F.col(time_col).between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
            earlier = earlier.filter(span | F.col(time_col).isNull() if nulls else span)
        # Keep only logged keys that occur in this merge: the merge's own keys
        # are the small side, so the log is filtered where it lies (a semi join
        # that can broadcast the merge's keys) instead of being shuffled; the
        # anti join then runs between two small frames.
        seen = earlier.select(key).join(rows.select(key).distinct(), key, "left_semi")
        fresh = rows.join(seen, key, "left_anti")
    fresh = fresh.checkpoint()
    rows.unpersist()
    entries = fresh.select(*cols).withColumn(MERGED_BY, F.lit(merge_id).cast("bigint"))
    if time_col:
        entries = entries.sortWithinPartitions(time_col)
    write_partitioned(entries, log_path, [part_col], mode="append")
    return fresh


SUMMARY_MONTH = "summary_month"


def upsert_days(spark: SparkSession, delta: DataFrame, path: str, day_col: str,
                combine: Callable[[DataFrame], DataFrame], merge_id: int) -> list:
    """Fold ``delta`` into the summary at ``path``, rewriting only the touched months.

    The summary is stored partitioned by the month of ``day_col``: a summary
    holds at most one row per day and key, so a month partition stays small at
    any data size, and a late row rewrites one month of summary rows instead of
    touching many tiny day folders. ``combine`` re-aggregates the stored rows of
    the touched days together with the delta rows (its output has the columns of
    ``delta``); the other days of the month are copied as they are.
    Returns every day ``delta`` touches, including days of months an earlier
    attempt of the same merge already rewrote, so callers can refresh what
    derives from them.
    """
    delta = delta.withColumn(SUMMARY_MONTH, F.trunc(F.col(day_col), "MM"))
    days = touched_values(delta, day_col)
    if not days:
        return []
    months = sorted({d.replace(day=1) for d in days if d is not None})
    stored_schema = delta.withColumn(MERGED_BY, F.lit(0).cast("bigint")).schema
    stored = read_if_present(spark, path, stored_schema)
    if stored is not None:
        stored = stored.filter(_in_values(SUMMARY_MONTH, months + [None] * (None in days)))
        done = [r[0] for r in stored.filter(F.col(MERGED_BY) == merge_id)
                .select(SUMMARY_MONTH).distinct().collect()]
        if done:
            delta = delta.filter(~_in_values(SUMMARY_MONTH, done))
            stored = stored.filter(~_in_values(SUMMARY_MONTH, done))
        stored = stored.drop(MERGED_BY, SUMMARY_MONTH)
        touched = F.coalesce(_in_values(day_col, days), F.lit(False))
        merged = combine(stored.filter(touched).unionByName(delta.drop(SUMMARY_MONTH)))
        merged = merged.unionByName(stored.filter(~touched))
    else:
        merged = combine(delta.drop(SUMMARY_MONTH))
    merged = (merged
              .withColumn(SUMMARY_MONTH, F.trunc(F.col(day_col), "MM"))
              .withColumn(MERGED_BY, F.lit(merge_id).cast("bigint")).checkpoint())
    write_partitioned(merged, path, [SUMMARY_MONTH])
    return days


def read_summary(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored summary without its merge stamps and month partition column; empty before the first merge."""
    return read_or_empty(spark, path, schema).drop(MERGED_BY, SUMMARY_MONTH)

"""The shared day-by-product summary: full build, incremental upkeep, and the
published daily ledger.

* ``daily_product_rollup`` builds the summary from all tickets.
* ``merge_ticket_slice`` folds one created_at slice of tickets into a stored
  summary, so the summary stays current as late tickets arrive without
  recomputing untouched days. Each slice is stamped with its end, and a rerun of
  a slice already merged changes nothing.
* ``merge_new_tickets`` merges what arrived since the last slice: the store itself
  records how far it has come, so a run after a stop needs no such information.
* ``publish_daily_ledger`` writes the ledger partitioned by day and rewrites
  only the days whose figures changed since the last publication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.rollup import (
    ROLLUP_COLUMNS, ROLLUP_SALE_COLUMNS, combine_rollup, day_product_rollup,
)
from daybook.operators.sales import distinct_sales
from daybook.operators.summary import read_if_present, read_summary, unseen_rows, upsert_days
from daybook.operators.rollup import day_totals
from daybook.plans.daily import LEDGER_COLUMNS, daily_ledger, expenses_per_day, ledger_rows
from daybook.sources.sinks import write_partitioned


def daily_product_rollup(tickets: DataFrame) -> DataFrame:
    """One row per (sale_date, product_id) with tickets, orphan products included."""
    rollup = day_product_rollup(distinct_sales(tickets, ROLLUP_SALE_COLUMNS))
    return rollup.select(*ROLLUP_COLUMNS)


def write_daily_product_rollup(tickets: DataFrame, path: str) -> None:
    """Write the summary partitioned by sale_date (all days replaced)."""
    rollup = day_product_rollup(distinct_sales(tickets, ROLLUP_SALE_COLUMNS))
    write_partitioned(rollup, path, ["sale_date"], dynamic=False)


def _stamp(value: dt.datetime) -> int:
    """A slice end as whole microseconds since the epoch (the merge id)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1_000_000)


def merge_ticket_slice(spark: SparkSession, tickets: DataFrame, store: str,
                       after: dt.datetime | None, until: dt.datetime) -> list:
    """Merge tickets with ``after < created_at <= until`` into the summary at ``store``.

    Tickets without created_at belong to the first slice (``after`` is None).
    Sale ids already merged by an earlier slice are skipped, so a copy that
    shows up again never counts twice. A slice that ends at or before the store's
    last recorded point is not merged again. Returns the days rewritten.
    """
    _, merged = restart_point(spark, store)
    if merged is not None and _stamp(until) <= _stamp(merged):
        return []
    _record(spark, store, until, finished=False)
    created = F.col("created_at")
    cond = created <= F.lit(until)
    cond = (cond | created.isNull()) if after is None else (cond & (created > F.lit(after)))
    rows = (tickets.filter(cond)
            .select("sale_id", *ROLLUP_SALE_COLUMNS, "created_at", F.to_date(created).alias("arrival_day"))
            .distinct())
    merge_id = _stamp(until)
    fresh = unseen_rows(spark, rows, f"{store}/merged_sales", "sale_id", "arrival_day", merge_id,
                        time_col="created_at")
    delta = day_product_rollup(fresh.drop("arrival_day", "created_at"))
    days = upsert_days(spark, delta, f"{store}/summary", "sale_date", combine_rollup, merge_id)
    _record(spark, store, until, finished=True)
    return days


def _record(spark: SparkSession, store: str, until: dt.datetime, finished: bool) -> None:
    (spark.range(1).select(F.lit(until).alias("until"), F.lit(finished).alias("finished"))
     .write.mode("append").parquet(f"{store}/progress"))


def restart_point(spark: SparkSession, store: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Ends of the last slice that was begun and of the last that was merged."""
    log = read_if_present(spark, f"{store}/progress", "until timestamp, finished boolean")
    if log is None:
        return None, None
    return tuple(log.agg(F.max("until"), F.max(F.when(F.col("finished"), F.col("until")))).first())


def merge_new_tickets(spark: SparkSession, tickets: DataFrame, store: str,
                      until: dt.datetime) -> list:
    """Merge the tickets created up to ``until`` that the store does not hold yet.

    A slice that an earlier run began and did not finish is finished first, with
    its own end, so that what it had written is recognised. Returns the days rewritten.
    """
    begun, merged = restart_point(spark, store)
    days = []
    if begun is not None and begun != merged:
        days += merge_ticket_slice(spark, tickets, store, merged, begun)
        merged = begun
    days += merge_ticket_slice(spark, tickets, store, merged, until)
    return sorted(set(days), key=str)


def read_rollup_store(spark: SparkSession, store: str, schema) -> DataFrame:
    return read_summary(spark, f"{store}/summary", schema).select(*ROLLUP_COLUMNS)


def slice_ends(tickets: DataFrame, days: int = 91) -> list[dt.datetime]:
    """Cut-offs every ``days`` days covering all created_at values (one small aggregate)."""
    lo, hi = tickets.agg(F.min("created_at"), F.max("created_at")).collect()[0]
    if hi is None:
        return [dt.datetime(1970, 1, 1)]
    ends, step = [], dt.timedelta(days=days)
    cut = lo + step
    while cut < hi:
        ends.append(cut)
        cut += step
    ends.append(hi)
    return ends


def sales_per_day_from_store(spark: SparkSession, store: str, schema) -> DataFrame:
    """Per-day ticket figures from a stored day x product summary (no ticket scan)."""
    rows = read_summary(spark, f"{store}/summary", schema)
    return day_totals(rows).withColumnRenamed("sale_date", "day")


def publish_daily_ledger(spark: SparkSession, tickets: DataFrame | None, expenses: DataFrame,
                         path: str, per_day_sales: DataFrame | None = None) -> list:
    """Write the ledger partitioned by day, replacing only days whose rows changed.

    Per-day sales come from ``tickets`` or, when given, from ``per_day_sales``
    (e.g. ``sales_per_day_from_store`` over the summary that
    ``merge_ticket_slice`` keeps current, so publishing never rescans tickets).
    The new ledger is compared row by row (null-safe) with what is published;
    a rerun with unchanged inputs writes nothing. If a published day is gone from
    the inputs, the whole ledger is written anew. Returns the days written.
    """
    if per_day_sales is None:
        ledger = daily_ledger(tickets, expenses)
    else:
        ledger = ledger_rows(per_day_sales, expenses_per_day(expenses))
    schema = ledger.schema
    published = read_if_present(spark, path, schema)
    if published is None:
        changed = ledger
    else:
        cols = [c for c in LEDGER_COLUMNS if c != "day"]
        old = published.select("day", F.struct(*cols).alias("old"))
        new = ledger.select("day", F.struct(*cols).alias("new"), *cols)
        if not old.join(ledger, "day", "left_anti").isEmpty():
            whole = ledger.checkpoint()
            write_partitioned(whole, path, ["day"], dynamic=False)
            return [r[0] for r in whole.select("day").collect()]
        changed = (new.join(old, "day", "left")
                   .filter(~F.col("new").eqNullSafe(F.col("old")))
                   .select("day", *cols))
    changed = changed.checkpoint()
    days = [r[0] for r in changed.select("day").collect()]
    if days:
        write_partitioned(changed, path, ["day"])
    return days


# DuckDB statement of what the summary holds, used as an independent check.
DAILY_PRODUCT_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, unit_price, total, sale_ts FROM tickets)
SELECT sale_date, product_id, count(*)::BIGINT AS transactions, sum(quantity)::BIGINT AS units,
       sum(total) AS revenue, min(total) AS min_total, max(total) AS max_total,
       sum(unit_price) AS sum_unit_price, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM s GROUP BY sale_date, product_id
"""

"""Settling the books: every pending request applied, and the ledger that results.

Submitted sales are judged by the catalog as it stood when they were made, so a
price change that was entered later does not touch them. All tables are written
under one folder, which a rerun replaces in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.time import local_wall_time
from daybook.plans import changes, intake
from daybook.plans.daily import LEDGER_COLUMNS, daily_ledger
from daybook.sources import Tables
from daybook.sources.schemas import TICKETS
from daybook.sources.sinks import write_partitioned

#: Submissions of one product are judged in this many groups, so that no task gets all of a popular one.
PRODUCT_GROUPS = 16


def assess_at_request_time(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Submissions judged and priced by the catalog version valid when they were made.

    ``history`` is ``catalog_history``. Products that the requests created cannot be
    meant by a submission, and submissions without a time are left out.

    Versions and submissions of a product are put in one order of time, where each
    submission takes the version before it. The work grows with their sum; a join
    would compare every submission of a product with every version.
    """
    versions = history.filter(F.col("origin_change_id").isNull()).select(
        "product_id", F.col("valid_from").alias("at"), "version", F.struct("price", "active", "valid_to").alias("latest"),
        F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_GROUPS - 1))).alias("group"))
    rows = intake.first_submissions(requests).filter(F.col("requested_at").isNotNull()).withColumns({
        "at": local_wall_time("requested_at"), "group": F.pmod(F.hash("request_id"), F.lit(PRODUCT_GROUPS))})
    so_far = (Window.partitionBy("product_id", "group")
              .orderBy(F.col("at").asc_nulls_first(), F.col("version").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    judged = (rows.unionByName(versions, allowMissingColumns=True)
              .withColumn("latest", F.last("latest", ignorenulls=True).over(so_far))
              .filter(F.col("version").isNull()))
    valid = F.col("latest.valid_to").isNull() | (F.col("at") < F.col("latest.valid_to"))
    return intake.assess_priced(judged.withColumns({
        "catalog_price": F.when(valid, F.col("latest.price")), "catalog_active": F.when(valid, F.col("latest.active"))}))


def settle_books(tables: Tables, out: str) -> None:
    """Write ``sales``, ``rejected``, ``expenses`` and ``ledger`` under ``out``."""
    spark = tables.spark
    history = changes.catalog_history(tables.products, tables.product_changes, tables.tickets)
    assessed = assess_at_request_time(tables.sale_requests, history).checkpoint()
    kept = tables.tickets.distinct().join(tables.sale_voids.select("sale_id"), "sale_id", "left_anti")
    sales = kept.unionByName(intake.new_ticket_rows(assessed))
    write_partitioned(sales, f"{out}/sales", ["sale_date"], dynamic=False)
    (assessed.filter(F.col("status") == intake.REJECTED).drop("status")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    (changes.apply_expense_changes(tables.expenses, tables.expense_changes)
     .write.mode("overwrite").parquet(f"{out}/expenses"))
    settled = spark.read.schema(TICKETS).parquet(f"{out}/sales")
    write_partitioned(daily_ledger(settled, spark.read.parquet(f"{out}/expenses")), f"{out}/ledger", ["day"],
                      dynamic=False)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The settled ledger, one row per day."""
    return spark.read.parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)

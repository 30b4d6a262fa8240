"""Catalog change requests applied as they arrive.

Each micro-batch is decided on the catalog that the batches before it left, with
the same rules as a run over all requests. Its new catalog is written first, as the
next version, and its outcomes last; these name the version they belong to. A
batch replayed after a stop so finds the catalog it started from and writes the
same files again. The catalog is a small table, and its versions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.summary import MERGED_BY, read_if_present, read_or_empty, stream_merge_id
from daybook.plans import changes
from daybook.sources.schemas import PRODUCTS
from daybook.sources.sinks import write_partitioned
from daybook.streaming.sources import read_stream, run_available

OUTCOMES = "change_id bigint, op string, product_id bigint, status string, reason string"
STORED = f"{OUTCOMES}, version int, {MERGED_BY} bigint"


def catalog_handler(store: str, products: DataFrame, tickets: DataFrame):
    """foreachBatch handler: decide new requests, write the next catalog and the outcomes.

    ``products`` is the catalog before any request.
    """
    sold = tickets.select("product_id").distinct().checkpoint()
    last_given_id = products.agg(F.max("product_id")).first()[0] or 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_id = stream_merge_id(batch, batch_id)
        version, requests = 0, batch
        stored = read_if_present(spark, f"{store}/outcomes", STORED)
        if stored is not None:
            earlier = stored.filter(F.col(MERGED_BY) != merge_id)
            version = earlier.agg(F.max("version")).first()[0] or 0
            requests = batch.join(earlier, "change_id", "left_anti")
        if requests.isEmpty():
            return
        catalog = spark.read.schema(PRODUCTS).parquet(f"{store}/catalog/{version}") if version else products
        decisions = changes.product_change_decisions(catalog, requests, sold, last_given_id).checkpoint()
        (changes.apply_product_changes(catalog, requests, sold, decisions)
         .write.mode("overwrite").parquet(f"{store}/catalog/{version + 1}"))
        outcomes = changes.outcome_rows(decisions).withColumns(
            {"version": F.lit(version + 1), MERGED_BY: F.lit(merge_id).cast("bigint")})
        write_partitioned(outcomes, f"{store}/outcomes", ["version", MERGED_BY])
    return handle


def run_catalog_changes(spark: SparkSession, source: str, products: DataFrame, tickets: DataFrame,
                        store: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain the request files under ``source``, which land in the order of the requests."""
    stream = read_stream(spark, source, "product_changes", max_files_per_trigger)
    run_available(stream.writeStream.queryName("catalog_changes")
                  .foreachBatch(catalog_handler(store, products, tickets))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """One row per request: applied or rejected, and why."""
    return read_or_empty(spark, f"{store}/outcomes", STORED).drop("version", MERGED_BY)


def read_catalog(spark: SparkSession, store: str, products: DataFrame) -> DataFrame:
    """The catalog after all requests so far; ``products`` is the one before any request."""
    version = read_or_empty(spark, f"{store}/outcomes", STORED).agg(F.max("version")).first()[0]
    return products if version is None else spark.read.schema(PRODUCTS).parquet(f"{store}/catalog/{version}")

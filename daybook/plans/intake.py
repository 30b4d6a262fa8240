"""Sale intake: raw sale submissions assessed against the catalog.

Every submission is assessed by the same column expression in batch and in the
streaming job: quantity defaults to 1; the first failing check names the
rejection (missing_product, bad_quantity, product_not_found,
total_over_limit); accepted sales are priced at the current catalog price and
rounded half up to whole pesos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import labels as L
from daybook.functions.money import line_total
from daybook.functions.time import local_wall_time
from daybook.operators.summary import read_or_empty
from daybook.sources.schemas import ASSESSED_REQUESTS, REJECTED_REQUESTS, TICKETS

REQUEST_COLUMNS = ("request_id", "product_id", "quantity", "requested_at", "received_at",
                   "recorded_by", "notes")

ASSESSED_COLUMNS = tuple(ASSESSED_REQUESTS.names)

ACCEPTED = "accepted"
REJECTED = "rejected"

#: The table of requests that need no further work.
FINISHED = "request_id bigint"

#: Sales from submissions are numbered from here, far above the serial ids of the tills.
SUBMITTED_SALE_IDS = 1 << 40


def first_submissions(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received copy.

    ``min_by`` over the whole row is an aggregate with a map-side partial step,
    so a request retried many times never gathers its copies in one task.
    """
    others = [c for c in REQUEST_COLUMNS if c != "request_id"]
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("r"))
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in others])


def assess(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Status, reason, price and local sale time of each submission row, by ``products``."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"),
                              F.col("active").alias("catalog_active"))
    return assess_priced(requests.join(catalog, "product_id", "left"))


def assess_priced(rows: DataFrame) -> DataFrame:
    """``assess`` for submissions that carry ``catalog_price`` and ``catalog_active``."""
    qty = F.coalesce(F.col("quantity"), F.lit(1))
    priced_total = line_total("catalog_price", qty)
    reason = (F.when(F.col("product_id").isNull() | (F.col("product_id") == 0), F.lit("missing_product"))
              .when((qty < 1) | (qty > L.MAX_QUANTITY), F.lit("bad_quantity"))
              .when(F.col("catalog_price").isNull() |
                    ~F.coalesce(F.col("catalog_active"), F.lit(False)), F.lit("product_not_found"))
              .when(priced_total > L.MAX_SALE_TOTAL, F.lit("total_over_limit")))
    assessed = rows.withColumn("reason", reason)
    priced = F.col("reason").isNull() | (F.col("reason") == "total_over_limit")
    sale_ts = local_wall_time("requested_at")
    return assessed.select(
        "request_id", "product_id", qty.cast("int").alias("quantity"),
        F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        "reason",
        F.when(priced, F.col("catalog_price")).cast("decimal(10,2)").alias("unit_price"),
        F.when(priced, priced_total).cast("decimal(10,2)").alias("total"),
        F.to_date(sale_ts).alias("sale_date"),
        sale_ts.alias("sale_ts"),
        *[c for c in ("requested_at", "received_at", "recorded_by", "notes")])


def ingest_sale_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """One assessed row per distinct request_id (its earliest received copy)."""
    return assess(first_submissions(requests), products).select(*ASSESSED_COLUMNS)


def new_ticket_rows(assessed: DataFrame) -> DataFrame:
    """Accepted submissions as rows of the tickets table, with new sale ids.

    sale_id = SUBMITTED_SALE_IDS + request_id is unique, needs no global numbering
    pass, and is the same in every run, whatever the tills have sold in between.
    """
    acc = assessed.filter(F.col("status") == ACCEPTED)
    return acc.select(
        (F.lit(SUBMITTED_SALE_IDS) + F.col("request_id")).cast("bigint").alias("sale_id"),
        "product_id", "quantity", "unit_price", "total", "sale_date", "sale_ts",
        F.col("received_at").alias("created_at"),
        F.coalesce(F.col("recorded_by"), F.lit("Sistema")).alias("recorded_by"), "notes")


def write_intake(spark: SparkSession, requests: DataFrame, products: DataFrame,
                 tickets: str, rejected: str, finished: str) -> None:
    """Judge a batch of submissions; append sales to one table and refusals to another.

    ``tickets`` is the path of a tickets table, which may hold the sales of the tills;
    ``rejected`` gets the refused requests with their reason, and ``finished`` the ids of
    all requests once both are written. Each may be missing before the first run.

    Finished requests are skipped, so rerunning a batch writes nothing twice, and a sale
    that has been voided since stays away. What a run that broke off has written is found
    in the two tables, which are read within the ids of the batch only.
    """
    batch = first_submissions(requests).checkpoint()
    least, most = batch.agg(F.min("request_id"), F.max("request_id")).first()
    if least is None:
        return
    done = read_or_empty(spark, finished, FINISHED).filter(F.col("request_id").between(least, most))
    new = batch.join(done, "request_id", "left_anti")
    sold = (read_or_empty(spark, tickets, TICKETS)
            .filter(F.col("sale_id").between(SUBMITTED_SALE_IDS + least, SUBMITTED_SALE_IDS + most))
            .select((F.col("sale_id") - SUBMITTED_SALE_IDS).alias("request_id")))
    refused = (read_or_empty(spark, rejected, REJECTED_REQUESTS)
               .filter(F.col("request_id").between(least, most)).select("request_id"))
    assessed = assess(new.join(sold.union(refused), "request_id", "left_anti"), products).checkpoint()
    finishing = new.select("request_id").checkpoint()
    new_ticket_rows(assessed).hint("rebalance").write.mode("append").parquet(tickets)
    (assessed.filter(F.col("status") == REJECTED)
     .select(*REJECTED_REQUESTS.names).hint("rebalance").write.mode("append").parquet(rejected))
    finishing.sort("request_id").write.mode("append").parquet(finished)


def read_intake(spark: SparkSession, tickets: str, rejected: str) -> DataFrame:
    """The assessed rows of all submissions in the two tables that ``write_intake`` fills."""
    acc = read_or_empty(spark, tickets, TICKETS).filter(F.col("sale_id") >= SUBMITTED_SALE_IDS).select(
        (F.col("sale_id") - SUBMITTED_SALE_IDS).alias("request_id"), "product_id", "quantity",
        F.lit(ACCEPTED).alias("status"), F.lit(None).cast("string").alias("reason"),
        "unit_price", "total", "sale_date", "sale_ts")
    rej = read_or_empty(spark, rejected, REJECTED_REQUESTS).select(
        "request_id", "product_id", "quantity", F.lit(REJECTED).alias("status"), "reason",
        "unit_price", "total", "sale_date",
        local_wall_time("requested_at").alias("sale_ts"))
    return acc.unionByName(rej)


def rejections_by_reason(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected distinct submissions per local request day and reason, with their share."""
    assessed = ingest_sale_requests(requests, products)
    counts = assessed.groupBy(F.col("sale_date").alias("request_day"), "reason").agg(
        F.count(F.lit(1)).alias("n"))
    per_day = Window.partitionBy("request_day")
    return (counts.withColumn("day_total", F.sum("n").over(per_day))
            .filter(F.col("reason").isNotNull())
            .select("request_day", "reason", F.col("n").alias("rejected"),
                    (F.col("n") / F.col("day_total")).alias("share")))


# DuckDB statements of what intake returns, used as independent checks.
INGEST_SALE_REQUESTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k
                          FROM sale_requests) WHERE k = 1),
j AS (SELECT r.request_id, r.product_id, coalesce(r.quantity, 1) AS q, p.price, p.active, r.requested_at,
             round(p.price * coalesce(r.quantity, 1), 0) AS t
      FROM r LEFT JOIN products p ON p.product_id = r.product_id),
c AS (SELECT *, CASE WHEN product_id IS NULL OR product_id = 0 THEN 'missing_product'
                     WHEN q < 1 OR q > 100 THEN 'bad_quantity'
                     WHEN price IS NULL OR NOT coalesce(active, false) THEN 'product_not_found'
                     WHEN t > 500000 THEN 'total_over_limit' END AS reason FROM j)
SELECT request_id, product_id, q::INTEGER AS quantity,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL OR reason = 'total_over_limit' THEN price END AS unit_price,
       CASE WHEN reason IS NULL OR reason = 'total_over_limit' THEN t END AS total,
       (timezone('UTC', requested_at) - INTERVAL 5 HOUR)::DATE AS sale_date,
       timezone('UTC', requested_at) - INTERVAL 5 HOUR AS sale_ts
FROM c
"""

REJECTIONS_BY_REASON_SQL = """
WITH i AS (""" + INGEST_SALE_REQUESTS_SQL + """),
d AS (SELECT sale_date AS request_day, count(*) AS n FROM i GROUP BY sale_date)
SELECT i.sale_date AS request_day, i.reason, count(*)::BIGINT AS rejected, count(*)::DOUBLE / any_value(d.n) AS share
FROM i JOIN d ON d.request_day IS NOT DISTINCT FROM i.sale_date
WHERE i.reason IS NOT NULL GROUP BY i.sale_date, i.reason
"""

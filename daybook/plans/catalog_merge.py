"""Products entered twice under differently written names, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import sum_money
from daybook.functions.text import folded_name
from daybook.operators.sales import distinct_sales
from daybook.operators.summary import read_or_empty
from daybook.sources.schemas import PRODUCTS, TICKETS

PRODUCT_MAP = "product_id bigint, stays bigint"


def product_map(products: DataFrame) -> DataFrame:
    """Which product stays for each: an active one if there is any, then the lowest id.

    Letter case, white space and the encoding of accents make no difference between names.
    """
    folded = products.select("product_id", folded_name("name").alias("folded"),
                             (~F.coalesce("active", F.lit(False))).alias("inactive"))
    stays = folded.groupBy("folded").agg(F.min(F.struct("inactive", "product_id")).alias("first"))
    return folded.join(stays, "folded").select("product_id", F.col("first.product_id").alias("stays"))


def write_merged_catalog(spark: SparkSession, products: DataFrame, tickets: DataFrame, out: str) -> None:
    """Write the map from old to new ids, the merged catalog and the tickets moved to it under ``out``.

    Tickets of unknown products stay as they are.
    """
    product_map(products).write.parquet(f"{out}/map")
    ids = spark.read.schema(PRODUCT_MAP).parquet(f"{out}/map")
    products.join(ids.select(F.col("stays").alias("product_id")).distinct(), "product_id", "left_semi").select(
        *PRODUCTS.names).write.parquet(f"{out}/products")
    moved = tickets.join(ids, "product_id", "left").withColumn("product_id", F.coalesce("stays", "product_id"))
    moved.select(*TICKETS.names).write.parquet(f"{out}/tickets")


def merged_products(spark: SparkSession, out: str) -> DataFrame:
    """The merged catalog that was written to ``out``, with what each product stands for and has sold."""
    catalog = read_or_empty(spark, f"{out}/products", PRODUCTS)
    rows = read_or_empty(spark, f"{out}/map", PRODUCT_MAP).groupBy(F.col("stays").alias("product_id")).agg(
        F.count(F.lit(1)).alias("merged_products"))
    sales = distinct_sales(read_or_empty(spark, f"{out}/tickets", TICKETS), ("product_id", "quantity", "total"))
    sold = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("units"),
                                           sum_money("total").alias("revenue"))
    figure = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return catalog.join(rows, "product_id").join(sold, "product_id", "left").select(
        "product_id", "name", "price", "category", "active", "merged_products",
        figure("transactions", "bigint"), figure("units", "bigint"), figure("revenue", "decimal(20,2)"))


# DuckDB statement of the merged catalog, used as an independent check.
MERGE_DUPLICATE_PRODUCTS_SQL = r"""
WITH f AS (SELECT *, lower(trim(regexp_replace(nfc_normalize(name), '[\s\p{Z}\x{85}]+', ' ', 'g'))) AS folded FROM products),
m AS (SELECT product_id, first_value(product_id) OVER (PARTITION BY folded ORDER BY coalesce(active, false) DESC, product_id) AS stays FROM f),
s AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets),
t AS (SELECT stays, count(*) AS n, sum(quantity) AS u, sum(total) AS r FROM s JOIN m USING (product_id) GROUP BY stays)
SELECT p.product_id, p.name, p.price, p.category, p.active, (SELECT count(*) FROM m WHERE stays = p.product_id)::BIGINT AS merged_products,
       coalesce(t.n, 0)::BIGINT AS transactions, coalesce(t.u, 0)::BIGINT AS units, coalesce(t.r, 0) AS revenue
FROM products p LEFT JOIN t ON t.stays = p.product_id WHERE p.product_id IN (SELECT stays FROM m)
"""

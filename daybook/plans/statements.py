"""The monthly profit and loss statement.

Tickets are reduced to one row per month and product before the catalog names
their category; the year-to-date sums run over the few lines that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.sales import distinct_sales

AMOUNT = "decimal(21,2)"


def monthly_profit_and_loss(tickets: DataFrame, products: DataFrame, expenses: DataFrame) -> DataFrame:
    """Sales and active expenses by month and category, and the net result of each month.

    Sales of products that the catalog lacks have a null category.
    """
    sold = (distinct_sales(tickets, ("sale_date", "product_id", "total"))
            .groupBy(F.trunc("sale_date", "MM").alias("month"), "product_id")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("total").alias("amount"))
            .join(products.select("product_id", "category"), "product_id", "left")
            .select("month", F.lit("sales").alias("line"), "category", "entries", "amount"))
    spent = expenses.filter(F.col("active") == F.lit(True)).select(
        F.trunc("expense_date", "MM").alias("month"), F.lit("expenses").alias("line"), "category",
        F.lit(1).cast("bigint").alias("entries"), "amount")
    lines = (sold.unionByName(spent).groupBy("month", "line", "category")
             .agg(F.sum("entries").alias("entries"), F.sum("amount").cast(AMOUNT).alias("amount")))
    signed = F.when(F.col("line") == "sales", F.col("amount")).otherwise(-F.col("amount"))
    net = (lines.groupBy("month").agg(F.sum("entries").alias("entries"), F.sum(signed).cast(AMOUNT).alias("amount"))
           .select("month", F.lit("net").alias("line"), F.lit(None).cast("string").alias("category"),
                   "entries", "amount"))
    so_far = Window.partitionBy(F.year("month"), "line", "category").orderBy("month")
    return lines.unionByName(net).withColumn("year_to_date", F.sum("amount").over(so_far).cast(AMOUNT))


# DuckDB statement of the statement's lines, used as an independent check.
MONTHLY_PROFIT_AND_LOSS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, total FROM tickets),
e AS (SELECT date_trunc('month', s.sale_date)::DATE AS month, 'sales' AS line, p.category, s.total AS amount,
             s.total AS signed FROM s LEFT JOIN products p ON p.product_id = s.product_id
      UNION ALL
      SELECT date_trunc('month', expense_date)::DATE, 'expenses', category, amount, -amount FROM expenses WHERE active),
l AS (SELECT month, line, category, count(*)::BIGINT AS entries, sum(amount) AS amount FROM e GROUP BY ALL
      UNION ALL SELECT month, 'net', NULL, count(*)::BIGINT, sum(signed) FROM e GROUP BY month)
SELECT *, sum(amount) OVER (PARTITION BY year(month), line, category ORDER BY month) AS year_to_date FROM l
"""

"""Day-level reports: the ledger, one day's statistics and listings, history.

All of them read tickets as distinct sales and aggregate before touching the
catalog. The ledger's day spine is the union of sale days and expense days,
built by one full outer join of two per-day aggregates (each at most one row
per calendar day), never of the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import labels as L
from daybook.functions.money import ratio, sum_money
from daybook.functions.time import clock_text
from daybook.operators.catalog import catalog_inner_join
from daybook.operators.rollup import day_product_rollup, day_totals
from daybook.operators.sales import distinct_sales, in_days

LEDGER_COLUMNS = (
    "day", "revenue", "expenses", "net", "transactions", "distinct_products", "units",
    "avg_total", "min_total", "max_total", "first_sale_time", "last_sale_time", "status",
)

DEFAULT_SALE_TIME = "06:00:00"



def zero_money():
    return F.lit(0).cast("decimal(10,2)")


def status_label(net) -> "F.Column":
    return (F.when(net > 0, F.lit(L.STATUS_PROFIT))
            .when(net == 0, F.lit(L.STATUS_BREAK_EVEN))
            .otherwise(F.lit(L.STATUS_LOSS)))


def sales_per_day(tickets: DataFrame, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Ticket figures per sale day (column ``day``) from distinct sales."""
    sales = distinct_sales(tickets, ("sale_date", "product_id", "quantity", "total", "sale_ts"),
                           start, end)
    return day_totals(day_product_rollup(sales)).withColumnRenamed("sale_date", "day")


def expenses_per_day(expenses: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Active expense total per expense day; days with only inactive expenses give null."""
    return (in_days(expenses, "expense_date", start, end)
            .groupBy(F.col("expense_date").alias("day"))
            .agg(sum_money(F.when(F.col("active") == F.lit(True), F.col("amount")))
                 .alias("expenses")))


def ledger_rows(per_day_sales: DataFrame, per_day_expenses: DataFrame) -> DataFrame:
    """Ledger rows on the union of sale days and expense days.

    ``per_day_sales`` has day, transactions, distinct_products, units, revenue,
    min/max_total and first/last_time (seconds); ``per_day_expenses`` has day and
    expenses. Both hold at most one row per calendar day.
    """
    joined = per_day_sales.join(per_day_expenses, "day", "full_outer")
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)"))
    spent = F.coalesce(F.col("expenses"), F.lit(0).cast("decimal(20,2)"))
    net = (revenue - spent)
    return joined.select(
        "day",
        revenue.alias("revenue"),
        spent.alias("expenses"),
        net.alias("net"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        ratio("revenue", "transactions").alias("avg_total"),
        F.coalesce("min_total", zero_money()).alias("min_total"),
        F.coalesce("max_total", zero_money()).alias("max_total"),
        F.coalesce(clock_text("first_time"), F.lit(DEFAULT_SALE_TIME)).alias("first_sale_time"),
        F.coalesce(clock_text("last_time"), F.lit(DEFAULT_SALE_TIME)).alias("last_sale_time"),
        status_label(net).alias("status"),
    )


def daily_ledger(tickets: DataFrame, expenses: DataFrame,
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per-day ledger over sale days and expense days (inactive expenses included).

    ``start``/``end`` restrict both inputs before aggregation, so a one-day ledger
    scans one day of each table.
    """
    return ledger_rows(sales_per_day(tickets, start, end), expenses_per_day(expenses, start, end))


def financial_status_today(tickets: DataFrame, expenses: DataFrame, as_of: dt.date) -> DataFrame:
    """The ledger row of ``as_of`` (none when nothing at all falls on that day)."""
    return daily_ledger(tickets, expenses, as_of, as_of)


def day_statistics(tickets: DataFrame, expenses: DataFrame, day: dt.date) -> DataFrame:
    """One row of sales and expense figures of ``day``.

    Sales and expenses are tagged and unioned, then reduced by one global
    aggregation, so the result has exactly one row without joining frames.
    """
    sales = distinct_sales(tickets, ("product_id", "quantity", "total"), day, day)
    spend = expenses.filter((F.col("expense_date") == F.lit(day)) &
                            (F.col("active") == F.lit(True)))
    rows = sales.select(F.lit(True).alias("is_sale"), "sale_id", "product_id", "quantity",
                        "total", F.lit(None).cast("decimal(10,2)").alias("amount")).unionByName(
        spend.select(F.lit(False).alias("is_sale"), F.lit(None).cast("bigint").alias("sale_id"),
                     F.lit(None).cast("bigint").alias("product_id"),
                     F.lit(None).cast("int").alias("quantity"),
                     F.lit(None).cast("decimal(10,2)").alias("total"), "amount"))
    agg = rows.agg(
        F.count_distinct("product_id").alias("distinct_products"),
        F.count("sale_id").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total").alias("revenue"),
        (F.sum("total").cast("double") / F.count("total")).alias("avg_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("expenses"),
        F.count("amount").alias("expense_count"),
    )
    return agg.withColumn(
        "net", (F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")) - F.col("expenses")))


def daily_product_report(tickets: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """Per-product sales of ``day`` with the catalog price and the average price paid."""
    per_product = (distinct_sales(tickets, ("product_id", "quantity", "unit_price", "total"), day, day)
                   .groupBy("product_id").agg(
                       F.sum("quantity").cast("bigint").alias("units"),
                       F.count(F.lit(1)).alias("transactions"),
                       F.sum("total").alias("revenue"),
                       (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("avg_unit_price")))
    named = catalog_inner_join(per_product, products.select(
        "product_id", F.col("name").alias("product_name"), F.col("price").alias("current_price")))
    return named.select("product_id", "product_name", "current_price", "units", "transactions",
                        "revenue", "avg_unit_price")


def daily_product_history(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """All-history day x product report against the current catalog (catalog products only)."""
    sales = distinct_sales(tickets, ("sale_date", "product_id", "quantity", "unit_price", "total",
                                     "sale_ts"))
    rollup = day_product_rollup(sales)
    named = catalog_inner_join(rollup, products.select(
        "product_id", F.col("name").alias("product_name"), "category",
        F.col("price").alias("current_price")))
    return named.select(
        "sale_date", "product_id", "product_name", "category", "current_price", "units",
        "revenue", "transactions",
        (F.col("sum_unit_price").cast("double") / F.col("transactions")).alias("avg_unit_price"),
        "min_unit_price", "max_unit_price",
        clock_text("first_time").alias("first_sale_time"),
        clock_text("last_time").alias("last_sale_time"))


def sales_of_day(tickets: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """One day's sales of catalog products with the product name, newest first."""
    cols = ("product_id", "quantity", "unit_price", "total", "sale_ts", "created_at",
            "recorded_by", "notes")
    sales = distinct_sales(tickets, cols, day, day)
    named = catalog_inner_join(sales, products.select("product_id", F.col("name").alias("product_name")))
    return (named.select("sale_id", "product_id", "product_name", "quantity", "unit_price", "total",
                         "sale_ts", "created_at", "recorded_by", "notes")
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("sale_id").desc()))


def expenses_of_day(expenses: DataFrame, day: dt.date) -> DataFrame:
    """One day's active expenses, newest first."""
    return (expenses.filter((F.col("expense_date") == F.lit(day)) &
                            (F.col("active") == F.lit(True)))
            .select("expense_id", "concept", "amount", "description", "category", "expense_ts",
                    "created_at", "recorded_by")
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("expense_id").desc()))


def table_counts(products: DataFrame, expenses: DataFrame, tickets: DataFrame,
                 as_of: dt.date) -> DataFrame:
    """Active products, active expenses and the distinct sales of ``as_of``."""
    prods = products.filter(F.col("active") == F.lit(True)).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(L.COUNT_PRODUCTS).alias("table_label"), "rows")
    spend = expenses.filter(F.col("active") == F.lit(True)).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(L.COUNT_EXPENSES).alias("table_label"), "rows")
    sales = distinct_sales(tickets, (), as_of, as_of).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(L.COUNT_SALES).alias("table_label"), "rows")
    return prods.unionByName(spend).unionByName(sales).orderBy("table_label")


def daily_distinct_products_approx(tickets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day: exact distinct sales and an HLL estimate of distinct products.

    The estimate comes from a mergeable HyperLogLog sketch of fixed size
    (2^lg_config_k registers) per day, so memory per day stays bounded however
    many sales or products a day has; small days are counted exactly by the
    sketch's list mode. Sales are counted per day and product first, so the
    sketches see each product of a day once.
    """
    per_product = day_product_rollup(distinct_sales(tickets, ("sale_date", "product_id")))
    return per_product.groupBy("sale_date").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k))
        .cast("bigint").alias("approx_distinct_products"))


def price_history(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """Sold price periods per product and price, against the current catalog price."""
    sales = distinct_sales(tickets, ("product_id", "unit_price", "sale_date", "quantity"))
    periods = sales.groupBy("product_id", "unit_price").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"))
    current = products.select("product_id", F.col("price").alias("current_price"))
    return (periods.join(current, "product_id", "left")
            .withColumn("is_current",
                        F.coalesce(F.col("unit_price") == F.col("current_price"), F.lit(False))))


# DuckDB statement of what the ledger returns, used as an independent check.
DAILY_LEDGER_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total, sale_ts FROM tickets),
sd AS (
  SELECT sale_date AS day, count(*) AS transactions, count(DISTINCT product_id) AS distinct_products,
         sum(quantity) AS units, sum(total) AS revenue, min(total) AS min_total, max(total) AS max_total,
         min(strftime(sale_ts, '%H:%M:%S')) AS first_t, max(strftime(sale_ts, '%H:%M:%S')) AS last_t
  FROM s GROUP BY sale_date),
ed AS (SELECT expense_date AS day, sum(CASE WHEN active THEN amount END) AS expenses
       FROM expenses GROUP BY expense_date),
d AS (SELECT day FROM sd UNION SELECT day FROM ed)
SELECT d.day,
       coalesce(sd.revenue, 0) AS revenue,
       coalesce(ed.expenses, 0) AS expenses,
       coalesce(sd.revenue, 0) - coalesce(ed.expenses, 0) AS net,
       coalesce(sd.transactions, 0)::BIGINT AS transactions,
       coalesce(sd.distinct_products, 0)::BIGINT AS distinct_products,
       coalesce(sd.units, 0)::BIGINT AS units,
       coalesce(sd.revenue::DOUBLE / sd.transactions, 0) AS avg_total,
       coalesce(sd.min_total, 0) AS min_total,
       coalesce(sd.max_total, 0) AS max_total,
       coalesce(sd.first_t, '06:00:00') AS first_sale_time,
       coalesce(sd.last_t, '06:00:00') AS last_sale_time,
       CASE WHEN coalesce(sd.revenue, 0) - coalesce(ed.expenses, 0) > 0 THEN 'Ganancia'
            WHEN coalesce(sd.revenue, 0) - coalesce(ed.expenses, 0) = 0 THEN 'Equilibrio'
            ELSE 'Pérdida' END AS status
FROM d LEFT JOIN sd ON sd.day = d.day LEFT JOIN ed ON ed.day = d.day
"""

FINANCIAL_STATUS_TODAY_SQL = (
    "SELECT * FROM (" + DAILY_LEDGER_SQL + ") l WHERE day = {as_of}")

DAY_STATISTICS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets WHERE sale_date = {as_of}),
e AS (SELECT coalesce(sum(amount), 0) AS expenses, count(*) AS expense_count
      FROM expenses WHERE expense_date = {as_of} AND active)
SELECT count(DISTINCT product_id)::BIGINT AS distinct_products, count(s.sale_id)::BIGINT AS transactions,
       sum(quantity)::BIGINT AS units, sum(total) AS revenue, avg(total)::DOUBLE AS avg_total,
       min(total) AS min_total, max(total) AS max_total, any_value(e.expenses) AS expenses,
       any_value(e.expense_count)::BIGINT AS expense_count,
       coalesce(sum(total), 0) - any_value(e.expenses) AS net
FROM s RIGHT JOIN e ON true
"""

DAILY_PRODUCT_REPORT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, unit_price, total FROM tickets
           WHERE sale_date = {as_of})
SELECT s.product_id, p.name AS product_name, p.price AS current_price, sum(quantity)::BIGINT AS units,
       count(*)::BIGINT AS transactions, sum(total) AS revenue, avg(unit_price)::DOUBLE AS avg_unit_price
FROM s JOIN products p ON p.product_id = s.product_id
GROUP BY s.product_id, p.name, p.price
"""

DAILY_PRODUCT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, unit_price, total, sale_ts FROM tickets)
SELECT s.sale_date, s.product_id, p.name AS product_name, p.category, p.price AS current_price,
       sum(quantity)::BIGINT AS units, sum(total) AS revenue, count(*)::BIGINT AS transactions,
       avg(unit_price)::DOUBLE AS avg_unit_price, min(unit_price) AS min_unit_price,
       max(unit_price) AS max_unit_price,
       min(strftime(sale_ts, '%H:%M:%S')) AS first_sale_time,
       max(strftime(sale_ts, '%H:%M:%S')) AS last_sale_time
FROM s JOIN products p ON p.product_id = s.product_id
GROUP BY s.sale_date, s.product_id, p.name, p.category, p.price
"""

SALES_OF_DAY_SQL = """
SELECT DISTINCT t.sale_id, t.product_id, p.name AS product_name, t.quantity, t.unit_price, t.total,
       t.sale_ts, t.created_at, t.recorded_by, t.notes
FROM tickets t JOIN products p ON p.product_id = t.product_id
WHERE t.sale_date = {as_of}
"""

EXPENSES_OF_DAY_SQL = """
SELECT expense_id, concept, amount, description, category, expense_ts, created_at, recorded_by
FROM expenses WHERE expense_date = {as_of} AND active
"""

TABLE_COUNTS_SQL = """
SELECT 'gastos' AS table_label, count(*)::BIGINT AS rows FROM expenses WHERE active
UNION ALL SELECT 'productos', count(*)::BIGINT FROM products WHERE active
UNION ALL SELECT 'ventas', count(DISTINCT sale_id)::BIGINT FROM tickets WHERE sale_date = {as_of}
"""

DAILY_DISTINCT_PRODUCTS_SQL = """
SELECT sale_date, count(DISTINCT sale_id)::BIGINT AS transactions,
       count(DISTINCT product_id)::BIGINT AS approx_distinct_products
FROM tickets GROUP BY sale_date
"""

PRICE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, unit_price, sale_date, quantity FROM tickets)
SELECT s.product_id, s.unit_price, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       count(*)::BIGINT AS transactions, sum(quantity)::BIGINT AS units,
       any_value(p.price) AS current_price,
       coalesce(s.unit_price = any_value(p.price), false) AS is_current
FROM s LEFT JOIN products p ON p.product_id = s.product_id
GROUP BY s.product_id, s.unit_price
"""

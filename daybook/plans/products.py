"""Product and category reports over a window of recent sales.

Pattern shared by all of them: distinct sales of the window are reduced to one
row per product (partial aggregation absorbs a hot product), then the active
catalog is joined on, keeping unsold products where the report lists them.
Category figures are re-aggregated from per-product sums and counts, so an
average is always a sum over a count, never an average of averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import labels as L
from daybook.functions.money import ratio, sum_money
from daybook.functions.text import folded_name
from daybook.operators.catalog import active, catalog_inner_join, catalog_preserving_join
from daybook.operators.rollup import day_product_rollup
from daybook.operators.sales import distinct_sales, sale_figures, zero_filled

RANKING_WINDOW_DAYS = 31       # ranking and top ten: as_of - 30 onward
TRENDS_WINDOW_DAYS = 7         # trends view: as_of - 6 onward


def product_figures(tickets: DataFrame, start: dt.date | None, end: dt.date | None = None,
                    unit_price: bool = False) -> DataFrame:
    """transactions, units, revenue (and optionally summed unit price) per product."""
    cols = ("product_id", "quantity", "total") + (("unit_price",) if unit_price else ())
    aggs = sale_figures()
    if unit_price:
        aggs.append(F.sum("unit_price").alias("sum_unit_price"))
    return distinct_sales(tickets, cols, start, end).groupBy("product_id").agg(*aggs)


def _catalog_cols(products: DataFrame) -> DataFrame:
    return active(products).select("product_id", "name", "category", "price")


def performance_label(units: Column) -> Column:
    return (F.when(units == 0, F.lit(L.PERFORMANCE_NONE))
            .when(units < L.PERFORMANCE_LOW_BELOW, F.lit(L.PERFORMANCE_LOW))
            .when(units < L.PERFORMANCE_MEDIUM_BELOW, F.lit(L.PERFORMANCE_MEDIUM))
            .otherwise(F.lit(L.PERFORMANCE_HIGH)))


def class_label(units: Column) -> Column:
    return (F.when(units >= L.CLASS_STAR_MIN, F.lit(L.CLASS_STAR))
            .when(units >= L.CLASS_POPULAR_MIN, F.lit(L.CLASS_POPULAR))
            .when(units >= L.CLASS_REGULAR_MIN, F.lit(L.CLASS_REGULAR))
            .when(units > 0, F.lit(L.CLASS_SLOW))
            .otherwise(F.lit(L.CLASS_UNSOLD)))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k (top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_ranking(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Active products, sold or not, by units and revenue since as_of - 30 (no upper bound)."""
    start = as_of - dt.timedelta(days=RANKING_WINDOW_DAYS - 1)
    figs = product_figures(tickets, start)
    rows = zero_filled(catalog_preserving_join(figs, _catalog_cols(products)))
    return (rows.select("product_id", "name", "category", "price", "units", "revenue",
                        "transactions", ratio("revenue", "transactions").alias("avg_ticket"),
                        performance_label(F.col("units")).alias("performance"))
            .orderBy(F.col("units").desc(), F.col("revenue").desc(), "product_id"))


def top_ten_products(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """The first ten rows of the ranking, by units, revenue, then product_id."""
    ranking = product_ranking(tickets, products, as_of)
    order = [F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()]
    return _ranked(ranking, order, 10)


def top_products_month(tickets: DataFrame, products: DataFrame, as_of: dt.date,
                       k: int = 8, end: dt.date | None = None) -> DataFrame:
    """The ``k`` active products with most revenue since the first of as_of's month.

    Later sales count too unless ``end`` is given.
    """
    figs = product_figures(tickets, as_of.replace(day=1), end)
    rows = zero_filled(catalog_preserving_join(figs, _catalog_cols(products)))
    rows = rows.withColumn("avg_ticket", ratio("revenue", "transactions"))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    return _ranked(rows, order, k).select(
        "rank", "product_id", "name", "category", "price", "units", "revenue", "transactions",
        "avg_ticket")


def weekly_top_products(tickets: DataFrame, products: DataFrame, end_date: dt.date,
                        k: int = 10) -> DataFrame:
    """The ``k`` active products with most revenue in end_date - 6 .. end_date.

    Only sold products qualify, so this is an inner join of the week's
    per-product figures with the active catalog.
    """
    figs = product_figures(tickets, end_date - dt.timedelta(days=6), end_date, unit_price=True)
    rows = catalog_inner_join(figs.filter(F.col("units") > 0), _catalog_cols(products))
    rows = rows.withColumn("avg_unit_price",
                           F.col("sum_unit_price").cast("double") / F.col("transactions"))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    return _ranked(rows, order, k).select(
        "rank", "product_id", "name", "category", "units", "revenue", "transactions",
        "avg_unit_price")


def product_classification(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Every active product classed by units sold since as_of - 6 (no upper bound)."""
    figs = product_figures(tickets, as_of - dt.timedelta(days=TRENDS_WINDOW_DAYS - 1))
    rows = zero_filled(catalog_preserving_join(figs, _catalog_cols(products)))
    return rows.select("product_id", "name", "category", "price", "units", "revenue",
                       "transactions", class_label(F.col("units")).alias("classification"))


def category_figures(tickets: DataFrame, products: DataFrame, start: dt.date,
                     end: dt.date | None = None) -> DataFrame:
    """Per category of active products (as stored, null one group), sold or not."""
    figs = product_figures(tickets, start, end)
    rows = zero_filled(catalog_preserving_join(figs, _catalog_cols(products)))
    return (rows.groupBy("category").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"))
        .withColumn("avg_ticket", ratio("revenue", "transactions")))


def category_trend(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Category figures since as_of - 6 (no upper bound), revenue first."""
    start = as_of - dt.timedelta(days=TRENDS_WINDOW_DAYS - 1)
    return category_figures(tickets, products, start).orderBy(
        F.col("revenue").desc(), F.col("category").asc_nulls_first())


def weekly_top_categories(tickets: DataFrame, products: DataFrame, end_date: dt.date) -> DataFrame:
    """Category figures of the seven days ending on end_date, revenue first."""
    start = end_date - dt.timedelta(days=6)
    return category_figures(tickets, products, start, end_date).orderBy(
        F.col("revenue").desc(), F.col("category").asc_nulls_first())


def monthly_top_categories(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Category figures since the first day of as_of's month (no upper bound)."""
    return category_figures(tickets, products, as_of.replace(day=1)).orderBy(
        F.col("revenue").desc(), F.col("category").asc_nulls_first())


def category_prices(products: DataFrame) -> DataFrame:
    """Price range of the active catalog per category."""
    return active(products).groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("avg_price"))


def active_products(products: DataFrame, collation: str | None = None) -> DataFrame:
    """The active catalog by name, then product_id.

    Names compare by code point as stored unless ``collation`` names a Spark
    collation (e.g. 'es' for Spanish dictionary order, 'es_CI_AI' ignoring case
    and accents).
    """
    key = F.col("name") if collation is None else F.collate("name", collation)
    return active(products).orderBy(key, F.col("product_id"))


def product_name_clashes(products: DataFrame) -> DataFrame:
    """Products whose folded name is shared with another product."""
    folded = products.select("product_id", "name", folded_name("name").alias("folded_name"),
                             "active")
    sizes = folded.groupBy("folded_name").agg(F.count(F.lit(1)).alias("clash_size")) \
        .filter(F.col("clash_size") > 1)
    return folded.join(sizes, "folded_name").select(
        "product_id", "name", "folded_name", "active", "clash_size")


def per_product_forecast(tickets: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Next-week projection per product from its average day over as_of - 6 .. as_of."""
    sales = distinct_sales(tickets, ("sale_date", "product_id", "quantity", "total"),
                           as_of - dt.timedelta(days=6), as_of)
    per_day = day_product_rollup(sales)
    per_product = per_day.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days_with_sales"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"))
    names = products.select("product_id", "name")
    rows = per_product.join(names, "product_id", "left")
    days = F.col("days_with_sales")
    return rows.select(
        "product_id", "name", "days_with_sales",
        (F.col("units").cast("double") / days).alias("avg_daily_units"),
        (F.col("revenue").cast("double") / days).alias("avg_daily_revenue"),
        F.round(F.col("units").cast("decimal(38,10)") * 7 / days, 0).cast("bigint").alias("week_units"),
        F.round(F.col("revenue").cast("decimal(38,10)") * 7 / days, 0).cast("bigint")
        .alias("week_revenue"))


# DuckDB statements of what the reports return, used as independent checks.
_RANKING_BASE = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets
           WHERE sale_date >= {as_of} - 30),
f AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum(total) AS r FROM s GROUP BY product_id),
k AS (
SELECT p.product_id, p.name, p.category, p.price, coalesce(f.u, 0)::BIGINT AS units,
       coalesce(f.r, 0) AS revenue, coalesce(f.n, 0)::BIGINT AS transactions,
       coalesce(f.r::DOUBLE / f.n, 0) AS avg_ticket,
       CASE WHEN coalesce(f.u, 0) = 0 THEN 'Sin ventas' WHEN f.u < 10 THEN 'Bajo'
            WHEN f.u < 50 THEN 'Medio' ELSE 'Alto' END AS performance
FROM products p LEFT JOIN f ON f.product_id = p.product_id WHERE p.active)
"""

PRODUCT_RANKING_SQL = _RANKING_BASE + "SELECT * FROM k"

TOP_TEN_PRODUCTS_SQL = _RANKING_BASE + """
SELECT * FROM (SELECT k.*, row_number() OVER (ORDER BY units DESC, revenue DESC, product_id)::INTEGER AS rank
               FROM k) WHERE rank <= 10
"""

TOP_PRODUCTS_MONTH_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets
           WHERE sale_date >= date_trunc('month', {as_of})::DATE),
f AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum(total) AS r FROM s GROUP BY product_id),
k AS (SELECT p.product_id, p.name, p.category, p.price, coalesce(f.u, 0)::BIGINT AS units,
             coalesce(f.r, 0) AS revenue, coalesce(f.n, 0)::BIGINT AS transactions,
             coalesce(f.r::DOUBLE / f.n, 0) AS avg_ticket
      FROM products p LEFT JOIN f ON f.product_id = p.product_id WHERE p.active)
SELECT * FROM (SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS rank, k.* FROM k)
WHERE rank <= 8
"""

WEEKLY_TOP_PRODUCTS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, unit_price, total FROM tickets
           WHERE sale_date BETWEEN {as_of} - 6 AND {as_of}),
k AS (SELECT p.product_id, p.name, p.category, sum(s.quantity)::BIGINT AS units, sum(s.total) AS revenue,
             count(*)::BIGINT AS transactions, avg(s.unit_price)::DOUBLE AS avg_unit_price
      FROM s JOIN products p ON p.product_id = s.product_id WHERE p.active
      GROUP BY p.product_id, p.name, p.category HAVING sum(s.quantity) > 0)
SELECT * FROM (SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS rank, k.* FROM k)
WHERE rank <= 10
"""

PRODUCT_CLASSIFICATION_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets WHERE sale_date >= {as_of} - 6),
f AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum(total) AS r FROM s GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.price, coalesce(f.u, 0)::BIGINT AS units,
       coalesce(f.r, 0) AS revenue, coalesce(f.n, 0)::BIGINT AS transactions,
       CASE WHEN coalesce(f.u, 0) >= 20 THEN 'Producto Estrella' WHEN coalesce(f.u, 0) >= 10 THEN 'Producto Popular'
            WHEN coalesce(f.u, 0) >= 5 THEN 'Producto Regular' WHEN coalesce(f.u, 0) > 0 THEN 'Producto Lento'
            ELSE 'Sin Ventas' END AS classification
FROM products p LEFT JOIN f ON f.product_id = p.product_id WHERE p.active
"""

_CATEGORY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, quantity, total FROM tickets WHERE sale_date >= {start}),
f AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum(total) AS r FROM s GROUP BY product_id)
SELECT p.category, coalesce(sum(f.n), 0)::BIGINT AS transactions, coalesce(sum(f.u), 0)::BIGINT AS units,
       coalesce(sum(f.r), 0) AS revenue,
       CASE WHEN coalesce(sum(f.n), 0) = 0 THEN 0 ELSE sum(f.r)::DOUBLE / sum(f.n) END AS avg_ticket
FROM products p LEFT JOIN f ON f.product_id = p.product_id WHERE p.active
GROUP BY p.category
"""

CATEGORY_TREND_SQL = _CATEGORY_SQL.replace("{start}", "{as_of} - 6")
WEEKLY_TOP_CATEGORIES_SQL = _CATEGORY_SQL.replace("{start}", "{as_of} - 6 AND sale_date <= {as_of}")
MONTHLY_TOP_CATEGORIES_SQL = _CATEGORY_SQL.replace("{start}", "date_trunc('month', {as_of})::DATE")

CATEGORY_PRICES_SQL = """
SELECT category, count(*)::BIGINT AS products, min(price) AS min_price, max(price) AS max_price,
       avg(price)::DOUBLE AS avg_price
FROM products WHERE active GROUP BY category
"""

ACTIVE_PRODUCTS_SQL = "SELECT * FROM products WHERE active"

PER_PRODUCT_FORECAST_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total FROM tickets
           WHERE sale_date BETWEEN {as_of} - 6 AND {as_of}),
d AS (SELECT product_id, sale_date, sum(quantity) AS u, sum(total) AS r FROM s GROUP BY product_id, sale_date),
a AS (SELECT product_id, count(*) AS days_with_sales, sum(u)::DECIMAL(38,10) / count(*) AS au,
             sum(r)::DECIMAL(38,10) / count(*) AS ar FROM d GROUP BY product_id)
SELECT a.product_id, p.name, a.days_with_sales::BIGINT AS days_with_sales, au::DOUBLE AS avg_daily_units,
       ar::DOUBLE AS avg_daily_revenue, round(au * 7)::BIGINT AS week_units, round(ar * 7)::BIGINT AS week_revenue
FROM a LEFT JOIN products p ON p.product_id = a.product_id
"""

PRODUCT_NAME_CLASHES_SQL = """
WITH f AS (SELECT product_id, name, active,
                  lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g'),
                                       '\\s+', ' ', 'g')) AS folded_name FROM products),
c AS (SELECT folded_name, count(*)::BIGINT AS clash_size FROM f GROUP BY folded_name HAVING count(*) > 1)
SELECT f.product_id, f.name, f.folded_name, f.active, c.clash_size FROM f JOIN c USING (folded_name)
"""

"""Why sales changed: volume, prices and mix from month to month, and demand around price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import sum_money
from daybook.operators.sales import distinct_sales

SPAN_DAYS = 28


def _rounded_cents(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor, rounded half away from zero to a whole number of cents, as money.

    Both are whole numbers, so the rounding is exact.
    """
    whole = F.call_function("div", F.abs(numerator) * 2 + divisor, divisor * 2)
    return (whole * F.signum(numerator).cast("int")).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")


def revenue_change_drivers(tickets: DataFrame) -> DataFrame:
    """What volume, price and mix did to each product's revenue since the month before.

    Each month's figures also go to the month after it, where they are the previous ones, so
    that one aggregation has both. The three effects add up to the change exactly.
    """
    sales = distinct_sales(tickets)
    monthly = sales.groupBy(F.trunc("sale_date", "MM").alias("month"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), sum_money("total").alias("revenue"))
    months = tickets.agg(F.trunc(F.min("sale_date"), "MM").alias("first"), F.trunc(F.max("sale_date"), "MM").alias("last"))
    first, last = months.select("first").scalar(), months.select("last").scalar()
    own = F.col("ahead") == 0
    rows = (monthly.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
            .groupBy(F.add_months("month", F.col("ahead")).alias("month"), "product_id")
            .agg(*[F.coalesce(F.sum(F.when(own if now else ~own, F.col(c))), F.lit(0)).cast(kind).alias(name)
                   for now, c, kind, name in (
                       (False, "revenue", "decimal(20,2)", "previous_revenue"), (True, "revenue", "decimal(20,2)", "revenue"),
                       (False, "units", "bigint", "previous_units"), (True, "units", "bigint", "units"))])
            .filter((F.col("month") > first) & (F.col("month") <= last)))
    month = Window.partitionBy("month")
    rows = (rows.withColumn("all_units", F.sum("units").over(month))
            .withColumn("all_previous", F.sum("previous_units").over(month)))

    whole = lambda column: F.col(column).cast("decimal(16,0)")
    cents = lambda column: (F.col(column) * 100).cast("decimal(20,0)")
    volume = F.when(F.col("all_previous") > 0, _rounded_cents(
        cents("previous_revenue") * (whole("all_units") - whole("all_previous")), whole("all_previous")))
    price = F.when((F.col("units") > 0) & (F.col("previous_units") > 0), _rounded_cents(
        cents("revenue") * whole("previous_units") - whole("units") * cents("previous_revenue"), whole("previous_units")))
    effects = rows.withColumns({"volume_effect": F.coalesce(volume, F.lit(0)).cast("decimal(20,2)"),
                                "price_effect": F.coalesce(price, F.lit(0)).cast("decimal(20,2)")})
    mix = F.col("revenue") - F.col("previous_revenue") - F.col("volume_effect") - F.col("price_effect")
    return effects.select("month", "product_id", "previous_revenue", "revenue", "previous_units", "units",
                          "volume_effect", "price_effect", mix.cast("decimal(20,2)").alias("mix_effect"))


def price_change_effects(tickets: DataFrame, products: DataFrame, span: int = SPAN_DAYS) -> DataFrame:
    """Each price change with the product's share of all units sold before and after it.

    A product's price on a day is the highest one it was sold at. The figures are added up by
    day and product first; what follows depends on the length of the history alone.
    """
    sales = distinct_sales(tickets, ("sale_date", "product_id", "quantity", "unit_price"))
    days = sales.groupBy("sale_date", "product_id").agg(
        F.max("unit_price").alias("price"), F.sum("quantity").cast("bigint").alias("units")).withColumn(
        "day_number", F.unix_date("sale_date"))
    product = Window.partitionBy("product_id").orderBy("day_number")

    def around(order, column: str, name: str) -> dict[str, Column]:
        return {f"{name}_before": F.coalesce(F.sum(column).over(order.rangeBetween(-span, -1)), F.lit(0)),
                f"{name}_after": F.sum(column).over(order.rangeBetween(0, span - 1))}
    shop = (days.groupBy("sale_date", "day_number").agg(F.sum("units").alias("shop_units"))
            .withColumns(around(Window.orderBy("day_number"), "shop_units", "shop"))
            .select("sale_date", "shop_before", "shop_after"))
    changed = (days.withColumns({"old_price": F.lag("price").over(product), **around(product, "units", "units")})
               .filter("old_price <> price").join(products.select("product_id"), "product_id", "left_semi")
               .join(shop, "sale_date"))
    ratio = lambda a, b: F.when(b != 0, a.cast("double") / b.cast("double"))
    shares = changed.withColumns({f"share_{side}": ratio(F.col(f"units_{side}"), F.col(f"shop_{side}"))
                                  for side in ("before", "after")})
    demand = ratio(F.col("share_after"), F.col("share_before")) - 1
    return shares.select(
        "product_id", F.col("sale_date").alias("change_day"), "old_price", F.col("price").alias("new_price"),
        "units_before", "units_after", "share_before", "share_after",
        (demand / (ratio(F.col("price"), F.col("old_price")) - 1)).alias("elasticity"))


# DuckDB statements of what the reports return, used as independent checks.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, total FROM tickets),
a AS (SELECT date_trunc('month', sale_date)::DATE AS month, product_id, sum(quantity)::HUGEINT AS u,
             (sum(total) * 100)::HUGEINT AS r FROM s GROUP BY ALL),
b AS (SELECT coalesce(c.month, (p.month + INTERVAL 1 MONTH)::DATE) AS month, coalesce(c.product_id, p.product_id) AS product_id,
             coalesce(c.u, 0) AS u, coalesce(c.r, 0) AS r, coalesce(p.u, 0) AS u0, coalesce(p.r, 0) AS r0
      FROM a c FULL JOIN a p ON p.product_id = c.product_id AND (p.month + INTERVAL 1 MONTH)::DATE = c.month),
t AS (SELECT *, sum(u) OVER (PARTITION BY month)::HUGEINT AS tu, sum(u0) OVER (PARTITION BY month)::HUGEINT AS tu0 FROM b
      WHERE month > (SELECT min(month) FROM a) AND month <= (SELECT max(month) FROM a)),
e AS (SELECT *, CASE WHEN tu0 = 0 THEN 0 ELSE sign(tu - tu0) * ((2 * r0 * abs(tu - tu0) + tu0) // (2 * tu0)) END AS v,
             CASE WHEN u = 0 OR u0 = 0 THEN 0
                  ELSE sign(r * u0 - u * r0) * ((2 * abs(r * u0 - u * r0) + u0) // (2 * u0)) END AS p FROM t)
SELECT month, product_id, r0 / 100 AS previous_revenue, r / 100 AS revenue, u0::BIGINT AS previous_units, u::BIGINT AS units,
       v / 100 AS volume_effect, p / 100 AS price_effect, (r - r0 - v - p) / 100 AS mix_effect
FROM e
"""

PRICE_CHANGE_EFFECTS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, sale_date, product_id, quantity, unit_price FROM tickets),
d AS (SELECT product_id, sale_date, max(unit_price) AS price, sum(quantity)::BIGINT AS u FROM s GROUP BY ALL),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY sale_date) AS old FROM d),
x AS (SELECT product_id, sale_date AS change_day, old AS old_price, price AS new_price FROM c
      WHERE old <> price AND product_id IN (SELECT product_id FROM products)),
f AS (SELECT x.*,
        (SELECT coalesce(sum(u), 0) FROM d WHERE d.product_id = x.product_id AND d.sale_date BETWEEN change_day - 28 AND change_day - 1) AS ub,
        (SELECT coalesce(sum(u), 0) FROM d WHERE d.product_id = x.product_id AND d.sale_date BETWEEN change_day AND change_day + 27) AS ua,
        (SELECT coalesce(sum(u), 0) FROM d WHERE d.sale_date BETWEEN change_day - 28 AND change_day - 1) AS tb,
        (SELECT coalesce(sum(u), 0) FROM d WHERE d.sale_date BETWEEN change_day AND change_day + 27) AS ta FROM x),
h AS (SELECT *, ub::DOUBLE / nullif(tb, 0) AS sb, ua::DOUBLE / nullif(ta, 0) AS sa FROM f)
SELECT product_id, change_day, old_price, new_price, ub::BIGINT AS units_before, ua::BIGINT AS units_after,
       sb AS share_before, sa AS share_after,
       (sa / nullif(sb, 0) - 1) / (new_price::DOUBLE / nullif(old_price, 0)::DOUBLE - 1) AS elasticity
FROM h
"""

"""Data quality: rule violation counts, flagged tickets and clean loads.

The clean loads classify every row once and write it once: a single write
partitioned by (load_status, day) produces the clean table
(``<out>/load_status=clean``, itself a table partitioned by day) next to the
quarantine (``<out>/load_status=quarantine``, with the failing rule), so the
input is scanned and deduplicated a single time however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import labels as L
from daybook.functions.money import line_total, trim_ws
from daybook.functions.text import folded_name_loose
from daybook.functions.time import is_off_hours, local_instant, local_wall_time
from daybook.sources.schemas import EXPENSES, TICKETS
from daybook.operators.summary import read_if_present
from daybook.sources.sinks import write_partitioned

CLEAN = "clean"
QUARANTINE = "quarantine"


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _known_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.lit(True).alias("known_product"))


def check_integrity(tickets: DataFrame, products: DataFrame, expenses: DataFrame) -> DataFrame:
    """Violations per (table_name, rule) for the three core tables, zeros included."""
    cols = ("product_id", "quantity", "unit_price", "total", "sale_date", "sale_ts")
    sales = (tickets.groupBy("sale_id", *cols).agg(F.count(F.lit(1)).alias("copies"))
             .join(_known_products(products), "product_id", "left"))
    t = sales.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("known_product").isNull()).alias("orphan_product"),
        F.count_if((F.col("quantity") < 1) | (F.col("quantity") > L.MAX_QUANTITY)).alias("quantity_range"),
        F.count_if(F.col("total") != line_total("unit_price", "quantity")).alias("total_mismatch"),
        F.count_if(F.col("total") > L.MAX_SALE_TOTAL).alias("total_over_limit"),
        F.count_if(F.col("sale_date") != F.to_date("sale_ts")).alias("date_mismatch"),
        F.count_if(is_off_hours(F.hour("sale_ts"))).alias("off_hours"))
    folded = products.select(folded_name_loose("name").alias("folded"))
    clash = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
             .alias("name_clash"))
    p = products.agg(
        F.count_if((F.col("price") < L.MIN_PRODUCT_PRICE) | (F.col("price") > L.MAX_PRODUCT_PRICE))
        .alias("price_range"),
        F.count_if(F.col("category").isNull()).alias("null_category"))
    e = expenses.agg(
        F.count_if((F.col("amount") < 0) | (F.col("amount") > L.MAX_EXPENSE_AMOUNT)).alias("amount_range"),
        F.count_if(trim_ws("concept") == "").alias("blank_concept"))

    def long(frame: DataFrame, table: str, rules: list[str]) -> DataFrame:
        parts = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
        return frame.selectExpr(f"'{table}' AS table_name",
                                f"stack({len(rules)}, {parts}) AS (rule, violations)")

    return (long(t, "tickets", ["repeated_rows", "orphan_product", "quantity_range", "total_mismatch",
                                "total_over_limit", "date_mismatch", "off_hours"])
            .unionByName(long(p, "products", ["price_range", "null_category"]))
            .unionByName(long(clash, "products", ["name_clash"]))
            .unionByName(long(e, "expenses", ["amount_range", "blank_concept"])))


def off_hours_sales(tickets: DataFrame) -> DataFrame:
    """Sales recorded (created_at, local time) outside 06:00-12:00, one row per sale_id.

    The flag is computed before deduplication (copies are identical), so only
    flagged rows reach the shuffle.
    """
    recorded = local_wall_time("created_at")
    flagged = (tickets.select("sale_id", "product_id", "sale_date", "sale_ts", "total",
                              recorded.alias("recorded_local"))
               .filter(F.col("recorded_local").isNotNull())
               .withColumn("recorded_hour", F.hour("recorded_local").cast("int"))
               .filter(is_off_hours(F.col("recorded_hour"))))
    return flagged.distinct()


def late_tickets(tickets: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Tickets stored more than ``max_delay_seconds`` after the sale instant (sale_ts at UTC-5)."""
    delay_us = F.unix_micros("created_at") - F.unix_micros(local_instant("sale_ts"))
    late = (tickets.select("sale_id", "sale_date", "sale_ts", "created_at",
                           delay_us.alias("delay_us"))
            .filter(F.col("delay_us") > F.lit(max_delay_seconds * 1_000_000)))
    return (late.select("sale_id", "sale_date", "sale_ts", "created_at",
                        F.floor(F.col("delay_us") / 1_000_000).cast("bigint").alias("delay_seconds"))
            .distinct())


TICKET_RULES = ("orphan_product", "quantity_range", "negative_price", "total_mismatch",
                "total_over_limit")


def _holds(condition):
    """``condition`` with null counted as false."""
    return F.coalesce(condition, F.lit(False))


def classify_tickets(tickets: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct tickets with ``rule`` = first broken table rule (null when clean).

    A missing quantity breaks ``quantity_range``; a missing price or total breaks
    ``total_mismatch``.
    """
    rows = tickets.distinct().join(_known_products(products), "product_id", "left")
    rule = _first_failure([
        ("orphan_product", F.col("known_product").isNull()),
        ("quantity_range", ~_holds(F.col("quantity").between(1, L.MAX_QUANTITY))),
        ("negative_price", F.col("unit_price") < 0),
        ("total_mismatch", ~_holds(F.col("total") == line_total("unit_price", "quantity"))),
        ("total_over_limit", F.col("total") > L.MAX_SALE_TOTAL),
    ])
    return rows.select(*[f.name for f in TICKETS.fields], rule.alias("rule"))


def classify_expenses(expenses: DataFrame) -> DataFrame:
    """Expenses with ``rule`` = first broken table rule (null when clean)."""
    concept = F.col("concept")
    rule = _first_failure([
        ("missing_concept", concept.isNull() | (trim_ws(concept) == "")),
        ("amount_range", F.col("amount").isNull() | (F.col("amount") < 0) |
         (F.col("amount") > L.MAX_EXPENSE_AMOUNT)),
        ("concept_too_long", F.length(concept) > L.MAX_CONCEPT_LENGTH),
    ])
    return expenses.select(*[f.name for f in EXPENSES.fields], rule.alias("rule"))


def _write_classified(rows: DataFrame, out: str, day_column: str) -> None:
    status = F.when(F.col("rule").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    write_partitioned(rows.withColumn("load_status", status), out, ["load_status", day_column],
                      dynamic=False)


def load_clean_tickets(tickets: DataFrame, products: DataFrame, out: str) -> None:
    """Write distinct tickets split into the clean table and the quarantine.

    Each run replaces both sides in full, so a ticket whose verdict changed is in
    one of them only.
    """
    _write_classified(classify_tickets(tickets, products), out, "sale_date")


def load_clean_expenses(expenses: DataFrame, out: str) -> None:
    """Write expenses split into the clean table and the quarantine."""
    _write_classified(classify_expenses(expenses), out, "expense_date")


def read_loaded(spark: SparkSession, out: str, schema, status: str = CLEAN) -> DataFrame:
    """Read back one side of a clean load with the table's declared columns.

    A side with no rows was never written and reads as an empty table.
    """
    from pyspark.sql.types import StringType, StructField, StructType
    fields = list(schema.fields) + ([StructField("rule", StringType(), True)]
                                    if status == QUARANTINE else [])
    full = StructType(fields)
    frame = read_if_present(spark, f"{out}/load_status={status}", full)
    if frame is None:
        return spark.createDataFrame([], full)
    return frame.select(*[f.name for f in fields])


# DuckDB statements of what the checks return, used as independent checks.
CHECK_INTEGRITY_SQL = """
WITH g AS (SELECT sale_id, product_id, quantity, unit_price, total, sale_date, sale_ts, count(*) AS copies
           FROM tickets GROUP BY ALL),
s AS (SELECT g.*, p.product_id IS NULL AS orphan FROM g LEFT JOIN products p USING (product_id)),
t AS (SELECT sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (WHERE orphan) AS orphan_product,
             count(*) FILTER (WHERE quantity < 1 OR quantity > 100) AS quantity_range,
             count(*) FILTER (WHERE total <> round(quantity * unit_price, 0)) AS total_mismatch,
             count(*) FILTER (WHERE total > 500000) AS total_over_limit,
             count(*) FILTER (WHERE sale_date <> sale_ts::DATE) AS date_mismatch,
             count(*) FILTER (WHERE hour(sale_ts) < 6 OR hour(sale_ts) >= 12) AS off_hours FROM s),
f AS (SELECT lower(regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g')) AS k FROM products),
c AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS name_clash FROM (SELECT k, count(*) AS n FROM f GROUP BY k)),
p AS (SELECT count(*) FILTER (WHERE price < 1000 OR price > 50000) AS price_range,
             count(*) FILTER (WHERE category IS NULL) AS null_category FROM products),
e AS (SELECT count(*) FILTER (WHERE amount < 0 OR amount > 1000000) AS amount_range,
             count(*) FILTER (WHERE regexp_replace(concept, '^\\s+|\\s+$', '', 'g') = '') AS blank_concept
      FROM expenses)
SELECT 'tickets' AS table_name, 'repeated_rows' AS rule, repeated_rows::BIGINT AS violations FROM t
UNION ALL SELECT 'tickets', 'orphan_product', orphan_product FROM t
UNION ALL SELECT 'tickets', 'quantity_range', quantity_range FROM t
UNION ALL SELECT 'tickets', 'total_mismatch', total_mismatch FROM t
UNION ALL SELECT 'tickets', 'total_over_limit', total_over_limit FROM t
UNION ALL SELECT 'tickets', 'date_mismatch', date_mismatch FROM t
UNION ALL SELECT 'tickets', 'off_hours', off_hours FROM t
UNION ALL SELECT 'products', 'price_range', price_range FROM p
UNION ALL SELECT 'products', 'null_category', null_category FROM p
UNION ALL SELECT 'products', 'name_clash', name_clash::BIGINT FROM c
UNION ALL SELECT 'expenses', 'amount_range', amount_range FROM e
UNION ALL SELECT 'expenses', 'blank_concept', blank_concept FROM e
"""

OFF_HOURS_SALES_SQL = """
SELECT DISTINCT sale_id, product_id, sale_date, sale_ts, total,
       timezone('UTC', created_at) - INTERVAL 5 HOUR AS recorded_local,
       hour(timezone('UTC', created_at) - INTERVAL 5 HOUR)::INTEGER AS recorded_hour
FROM tickets
WHERE created_at IS NOT NULL
  AND (hour(timezone('UTC', created_at) - INTERVAL 5 HOUR) < 6
       OR hour(timezone('UTC', created_at) - INTERVAL 5 HOUR) >= 12)
"""

LATE_TICKETS_SQL = """
SELECT DISTINCT sale_id, sale_date, sale_ts, created_at,
       floor((epoch_us(timezone('UTC', created_at)) - epoch_us(sale_ts + INTERVAL 5 HOUR)) / 1000000)::BIGINT
         AS delay_seconds
FROM tickets
WHERE created_at IS NOT NULL
  AND epoch_us(timezone('UTC', created_at)) - epoch_us(sale_ts + INTERVAL 5 HOUR) > 3600000000::BIGINT
"""

LOAD_CLEAN_TICKETS_SQL = """
SELECT DISTINCT t.* FROM tickets t
WHERE t.product_id IN (SELECT product_id FROM products)
  AND t.quantity BETWEEN 1 AND 100 AND t.unit_price >= 0
  AND t.total = round(t.quantity * t.unit_price, 0) AND t.total <= 500000
"""

LOAD_CLEAN_EXPENSES_SQL = """
SELECT * FROM expenses
WHERE concept IS NOT NULL AND regexp_replace(concept, '^\\s+|\\s+$', '', 'g') <> ''
  AND amount IS NOT NULL AND amount BETWEEN 0 AND 1000000 AND length(concept) <= 200
"""

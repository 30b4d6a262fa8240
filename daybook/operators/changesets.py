"""Ordered change requests applied to a snapshot, as set operations.

Requests apply in (requested_at, id) order, each on the state left by the
earlier ones. Whether a request succeeds depends on the state of its own row,
and that state changes only through a few events (the first successful
delete), so the outcome of every request can be decided with per-key
aggregates (partial aggregation, no per-key sort of the whole history) and
equi-joins rather than by replaying requests one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import parse_number, round_pesos, trim_ws

APPLIED = "applied"
REJECTED = "rejected"


def order_key(time_col: str = "requested_at", id_col: str = "change_id") -> Column:
    """Total order of requests: (requested_at, id) compared as a struct."""
    return F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))


def parsed_fields(changes: DataFrame, text_col: str, number_col: str) -> DataFrame:
    """Add ``<text>_t`` (trimmed), ``<number>_num`` (parsed) and ``<number>_r`` (rounded)."""
    return (changes.withColumn(f"{text_col}_t", trim_ws(text_col))
            .withColumn(f"{number_col}_num", parse_number(number_col))
            .withColumn(f"{number_col}_r", round_pesos(f"{number_col}_num")))


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_before(a: Column, b: Column) -> Column:
    """a < b for order keys, where a null ``b`` means "never" (+infinity)."""
    return b.isNull() | (a < b)

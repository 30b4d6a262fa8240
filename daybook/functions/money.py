"""Money and number expressions.

Money stays DECIMAL end to end; rounding to whole pesos is HALF_UP on the exact
decimal value. Raw numbers typed by staff arrive as text and are parsed with
``try_cast`` so unparsable input becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions import labels as L

# Precision used to parse raw number text before rounding it once to pesos.
PARSE_TYPE = "decimal(38,10)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def parse_number(text: Column | str) -> Column:
    """Trimmed text parsed as a decimal number; null when empty or unparsable."""
    return trim_ws(text).try_cast(PARSE_TYPE)


def round_pesos(c: Column | str) -> Column:
    """Round a decimal half up to whole pesos."""
    return F.round(col_(c), 0)


def line_total(unit_price: Column | str, quantity: Column | str) -> Column:
    """quantity x unit_price rounded half up to whole pesos, as DECIMAL(10,2)."""
    return F.round(col_(unit_price) * col_(quantity), 0).cast("decimal(20,2)")


def money(c: Column | str) -> Column:
    """Cast to the table money type DECIMAL(10,2)."""
    return col_(c).cast("decimal(10,2)")


def sum_money(c: Column | str) -> Column:
    """Sum of money as DECIMAL(20,2) (also when re-summing partial sums)."""
    return F.sum(col_(c)).cast("decimal(20,2)")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, 0 when den is 0 or null."""
    n, d = col_(num), col_(den)
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        n.cast("double") / d.cast("double"))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Percentage change rounded half up to 2 decimals.

    previous = 0 gives 100 when current > 0, else 0.
    """
    c, p = col_(current).cast("double"), col_(previous).cast("double")
    raw = (c - p) / p * 100.0
    return (F.when(p == 0, F.when(c > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
            .otherwise(F.round(raw.cast("decimal(38,12)"), 2).cast("double")))


def trend_label(pct: Column | str) -> Column:
    """Trend label of a percentage change (exactly -10 is a strong decline)."""
    p = col_(pct)
    return (F.when(p > L.TREND_STRONG_PCT, F.lit(L.TREND_STRONG_GROWTH))
            .when(p > 0, F.lit(L.TREND_MODERATE_GROWTH))
            .when(p == 0, F.lit(L.TREND_STABLE))
            .when(p > -L.TREND_STRONG_PCT, F.lit(L.TREND_MODERATE_DECLINE))
            .otherwise(F.lit(L.TREND_STRONG_DECLINE)))

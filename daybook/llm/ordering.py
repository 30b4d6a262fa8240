"""Running totals over a random order, without putting a group into one task.

Rows get a random 64-bit key. Its top bits name a slice, so the slices of a
group are equally large and ordered. Totals per slice are few; their running sum
gives each slice its offset, and only the rows of one slice are sorted together.
A source holding most of the rows is thereby spread over all slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a group at least, and rows of a slice on average at most.
LEAST_SLICES = 1024
ROWS_PER_SLICE = 50_000


def random_key(seed: int, *columns: Column) -> Column:
    """A 64-bit key that depends on the seed and the values alone, so reruns agree."""
    return F.xxhash64(F.lit(seed), *columns)


def slice_bits(rows: int) -> int:
    """Bits that number the slices for a table of this many rows."""
    return max(LEAST_SLICES, rows // ROWS_PER_SLICE).bit_length()


def slice_of(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def running_total(rows: DataFrame, totals: DataFrame, group: list[str], part: str,
                  order: list[str], weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the group before this one.

    ``totals`` has a row per group and ``part`` with the column ``total``, and
    may carry further columns, which are added too. The order is by ``part``,
    then by ``order`` within it.
    """
    earlier = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(part)
    offsets = totals.withColumn("_offset", F.sum("total").over(
        earlier.rowsBetween(Window.unboundedPreceding, 0)) - F.col("total")).drop("total")
    within = (Window.partitionBy(*group, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(offsets, [*group, part])
            .withColumn(name, F.col("_offset") + F.sum(weight).over(within) - weight)
            .drop("_offset"))

"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node passes its larger
neighbours on to its smallest one, then its smaller neighbours. Both keep what is
connected connected and end in stars around the smallest node of each component.
Links stay in tables throughout; a node with very many links is spread by
adaptive execution, since both sides of each join come from written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has the columns ``high`` and ``low``; loops and repeats do no harm.
    """
    links = staged(_tidy(links), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()):
        links = _pass_larger(links)
        links = _pass_smaller(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def _tidy(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
            .filter("high <> low").distinct())


def _pass_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of itself and its neighbours."""
    own = links.select(F.col("low").alias("node"), F.col("low").alias("least"))
    smaller = links.select(F.col("high").alias("node"), F.col("low").alias("least"))
    least = staged(own.union(smaller).groupBy("node").agg(F.min("least").alias("least")), "links")
    return staged(_tidy(links.join(least, links["low"] == least["node"])
                        .select("high", F.col("least").alias("low"))), "links")


def _pass_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = staged(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")),
                   "links")
    passed = (links.join(least, links["high"] == least["node"])
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return staged(_tidy(passed.union(least.select(F.col("node").alias("high"),
                                                  F.col("least").alias("low")))), "links")

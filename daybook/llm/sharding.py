"""Split a corpus into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded key and ranked within their source. Ordered by
rank divided by the source's size, the sources interleave in proportion, so any
stretch of that order has the mixture of the whole. The order is cut into
stretches of equal length. Copies of a row have neighbouring ranks, so the ranks are
first dealt out like cards, one to each shard in turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.ordering import random_key, running_total, slice_bits, slice_of
from daybook.llm.staging import packed, staged, unpacked

SOURCE = ["_no_source", "_source"]


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 11, source: str = "source",
                       identity: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 upward, without gaps).

    Shards differ by one row at most, and a source's rows in a shard differ from
    its share by no more rows than there are sources. Null is a source of its own; null texts and ids are
    rows like any other, equal rows are spread over the shards, and an empty table
    gives an empty result.
    """
    n_rows = docs.count()
    bits = slice_bits(n_rows)
    one = F.lit(1).cast("long")
    rows = packed(docs, _no_source=F.col(source).isNull(),
                  _source=F.coalesce(F.col(source).cast("string"), F.lit("")),
                  _key=random_key(seed, *[F.col(c) for c in identity])
                  ).withColumn("_slice", slice_of(F.col("_key"), bits))
    slices = staged(rows.groupBy(*SOURCE, "_slice").agg(F.count("*").alias("total")), "shard")
    sizes = slices.groupBy(*SOURCE).agg(F.sum("total").alias("_source_rows"))
    ranked = running_total(rows, slices.join(sizes, SOURCE), SOURCE, "_slice", ["_key"], one,
                           "_rank").withColumn("_rank", _dealt("_rank", "_source_rows", shards))
    # The middle of the row's place in its source runs from 0 to 1; stretches of it are equally full.
    ranked = ranked.withColumns({
        "_place": (F.col("_rank") + 0.5) / F.col("_source_rows"),
        "_stretch": F.expr(f"(2 * _rank + 1) * {1 << bits} div (2 * _source_rows)")})
    placed = running_total(ranked, staged(_stretch_sizes(sizes, 1 << bits), "shard"), [],
                           "_stretch", ["_place", *SOURCE], one, "_at")
    shard = F.expr(f"_at * {shards} div {max(1, n_rows)}")
    first = F.expr(f"((_at * {shards} div {max(1, n_rows)}) * {n_rows} + {shards - 1}) div {shards}")
    return unpacked(placed, docs.columns, shard=shard.cast("int"), slot=F.col("_at") - first)


def _dealt(rank: str, ranks: str, hands: int) -> Column:
    """The place of a rank after dealing all ranks to ``hands`` in turn and laying these end to end."""
    return F.expr(f"{rank} % {hands} * ({ranks} div {hands}) + least({rank} % {hands}, {ranks} % {hands})"
                  f" + {rank} div {hands}")


def _stretch_sizes(sizes: DataFrame, stretches: int) -> DataFrame:
    """How many rows fall into each stretch, from the sizes of the sources alone."""
    def ranks_below(end: str) -> str:
        return f"((2 * _source_rows * {end} - 1) div {stretches} + 1) div 2"

    return (sizes.withColumn("_stretch", F.explode(F.sequence(F.lit(0).cast("long"),
                                                              F.lit(stretches - 1).cast("long"))))
            .withColumn("_rows", F.expr(f"{ranks_below('(_stretch + 1)')}"
                                        f" - if(_stretch = 0, 0, {ranks_below('_stretch')})"))
            .groupBy("_stretch").agg(F.sum("_rows").alias("total")))

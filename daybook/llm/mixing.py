"""Mix sources to target weights, counted in words.

Every document gets a random key from its content. Within each source the
documents are ordered by that key, running totals of their words are summed
slice by slice, and the source is cut exactly at its budget. A budget above the
source's size takes whole passes over it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.ordering import random_key, running_total, slice_bits, slice_of
from daybook.llm.staging import packed, restored, staged, unpacked

SOURCE = ["_no_source", "_source"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_passes: float) -> DataFrame:
    """Budgets of the sources: ``_target`` beside ``_source_size``, a row per source.

    The sources, by code point with null last, take the weights in turn and
    divide ``share`` times all words. No target exceeds ``most_passes`` times its
    source; what is above is divided again by weight. That settles at one level
    of words per unit of weight: the highest that any source would see if all
    sources which fill up sooner were full.
    """
    everywhere = Window.partitionBy()
    turn = F.row_number().over(everywhere.orderBy(*SOURCE)) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    filling = everywhere.orderBy("_fills", *SOURCE)
    return (sizes
            .withColumn("_weight", weight)
            .withColumn("_most", F.col("_source_size") * F.lit(float(most_passes)))
            .withColumn("_fills", F.col("_most") / F.col("_weight"))
            .withColumn("_left", F.sum("_source_size").over(everywhere) * F.lit(float(share))
                        - F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, 0))
                        + F.col("_most"))
            .withColumn("_open", F.sum("_weight").over(
                filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_level", F.max(F.col("_left") / F.col("_open")).over(everywhere))
            .select(*SOURCE, "_source_size",
                    F.least("_most", F.col("_weight") * F.col("_level")).alias("_target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_passes: float = 2, seed: int = 7, source: str = "source",
                text: str = "text", identity: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Say how many words of each document the mix takes.

    Returns the columns of ``docs`` and, as longs, ``size`` (words of the
    document), ``source_size``, ``target`` (double; of its source), ``taken``
    (words that the mix takes, repeats counted; they sum to the target rounded to
    a word) and ``copies`` (how often to emit the document when none may be cut:
    the one at the budget's end counts if at least half of it fits).

    Null and empty texts have no words and take none. Null is a source of its
    own. Equal rows are told apart by order alone, so their figures together are
    the same in every run. An empty table gives an empty result.
    """
    placed = _mixed(docs, weights, share, most_passes, seed, source, text, identity)
    return unpacked(placed, docs.columns, **{name: F.col(f"_{name}") for name in (
        "size", "source_size", "target", "taken", "copies")})


def _mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
           most_passes: float = 2, seed: int = 7, source: str = "source", text: str = "text",
           identity: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The packed rows of ``docs`` with the figures of ``mix_sources``."""
    bits = slice_bits(docs.count())
    rows = packed(docs, _no_source=F.col(source).isNull(),
                  _source=F.coalesce(F.col(source).cast("string"), F.lit("")),
                  _size=word_count(F.col(text)),
                  _key=random_key(seed, *[F.col(c) for c in identity])
                  ).withColumn("_slice", slice_of(F.col("_key"), bits))
    slices = staged(rows.groupBy(*SOURCE, "_slice").agg(F.sum("_size").alias("total")), "mix")
    sizes = slices.groupBy(*SOURCE).agg(F.sum("total").alias("_source_size"))
    totals = slices.join(source_targets(sizes, weights, share, most_passes), SOURCE)
    placed = running_total(rows, totals, SOURCE, "_slice", ["_key", "_size"], F.col("_size"),
                           "_before")
    size, source_size = F.col("_size"), F.col("_source_size")
    passes = F.coalesce(F.floor(F.try_divide(F.col("_target"), source_size)), F.lit(0))
    rest = F.round(F.col("_target")).cast("long") - passes * source_size
    part = F.greatest(F.lit(0), F.least(size, rest - F.col("_before")))
    last = (part * 2 >= size) & (F.col("_before") < rest)
    return placed.withColumns({"_taken": (passes * size + part).cast("long"),
                               "_copies": (passes + last.cast("long")).cast("long")})


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: whole texts, each repeated as often as it is taken."""
    copies = F.array_repeat(F.lit(True), F.col("_copies").cast("int"))
    return restored(_mixed(docs, **options).withColumn("_copy", F.explode(copies)), docs.columns)

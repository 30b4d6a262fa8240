"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree on all but
``distance`` of the blocks they are split into. Fingerprints are therefore
matched on every choice of that many blocks, and the bits are compared only
among those that meet. A crowd of fingerprints sharing the same blocks is dealt
into cells of bounded size that together hold every pair; each cell reports only
links that connect its own groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.staging import packed, restored, staged

#: Fingerprints of one cell at most, about; half of them come from each of two parts of a crowd.
CELL = 1024


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of all runs of ``shingle`` words, as a signed 64-bit integer.

    Letters A-Z count as lower case and words end at ASCII white space. A text of
    fewer words is one run; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, runs, 50_000):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed)
                              for i in range(start, min(runs, start + 50_000))), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def block_masks(fingerprints: int, distance: int) -> list[int]:
    """Masks of shared blocks such that any two close fingerprints agree under one of them.

    More fingerprints take more and smaller blocks: the shared part stays wide
    enough that unrelated ones rarely meet.
    """
    for blocks in range(distance + 1, 65):
        shared = blocks - distance
        if shared * (64 // blocks) >= fingerprints.bit_length() + 1 or shared > 6:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, shared)]


def _connect(members: np.ndarray, distance: int) -> list[dict]:
    """Links from the first member of each group within ``members`` to the others."""
    links, rest = [], members.view(np.uint64)
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            close = np.bitwise_count(rest ^ reached.pop()) <= distance
            reached.extend(rest[close])
            links += [{"high": int(x), "low": int(root.view(np.int64))}
                      for x in rest[close].view(np.int64)]
            rest = rest[~close]
    return links


def close_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``high``, ``low``) that connect all distinct fingerprints at most ``distance`` apart.

    ``fingerprints`` is a written table with the distinct values in the column
    ``fingerprint``.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(fingerprints.count(), distance)])
    keyed = (fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
             .withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    crowds = staged(keyed.groupBy("mask", "block").agg(F.count("*").alias("crowd"))
                    .filter("crowd > 1"), "simhash")
    parts = F.ceil(F.col("crowd") * 2 / CELL)
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    cells = (keyed.join(crowds, ["mask", "block"]).withColumn("parts", parts)
             .withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("mask", "block", F.least("part", "other").alias("a"),
                      F.greatest("part", "other").alias("b"))
             .agg(F.collect_list("fingerprint").alias("members")))

    @F.pandas_udf("array<struct<high:long,low:long>>")
    def connect(cells: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in cells:
            yield batch.map(lambda members: _connect(np.asarray(members, np.int64), distance))

    return cells.select(F.explode(connect("members")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns a row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits), ``component_id`` (the smallest id in the group), ``text_key`` (a hash
    of the text, to tell rows with the same id apart) and ``group_key`` (one value
    per group). Null and empty texts have fingerprint zero and are one group. A
    null id never names a group that has another id. Repeated rows stay repeated,
    and an empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda value: fingerprint(value, shingle)).astype("int64")

    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                fingerprints(F.coalesce(F.col(text), F.lit(""))).alias("fingerprint")),
                    "simhash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    linked = components(close_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    members = staged(linked.join(distinct, "fingerprint"), "simhash")
    named = staged(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash")
    named = members.join(named, "root").select("fingerprint", "root", "component_id")
    groups = staged(distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("group_key"),
        F.coalesce("component_id", "first_id").alias("component_id")), "simhash")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", "text_key", "group_key")


def one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      **options) -> DataFrame:
    """The documents of ``docs`` without near duplicates: the smallest id of each group stays.

    A null id stays only where its group has no other. Of repeated rows one stays.
    """
    groups = near_duplicates(docs, text=text, doc_id=doc_id, **options)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = (groups.groupBy("group_key").agg(F.min(order).alias("first"))
            .select(F.coalesce("first.doc_id", F.lit(0)).alias("_id"),
                    F.col("first.doc_id").isNull().alias("_no_id"),
                    F.col("first.text_key").alias("_text_key")))
    key = ["_id", "_no_id", "_text_key"]
    rows = packed(docs, _id=F.coalesce(F.col(doc_id), F.lit(0)), _no_id=F.col(doc_id).isNull(),
                  _text_key=F.xxhash64(text))
    kept = rows.join(staged(kept, "simhash"), key, "left_semi").dropDuplicates(key)
    return restored(kept, docs.columns)

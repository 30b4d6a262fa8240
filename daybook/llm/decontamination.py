"""Find benchmark passages in documents with a Wu-Manber search over words.

All runs of ``window`` words of the benchmark items are searched for together. A
shift table, keyed by pairs of words, says how far the search may jump when the
text shows that pair; only at a pair that ends a run does it look into the bucket
of runs with that ending and compare word by word. Most of a clean text is
skipped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.repeats import joined
from daybook.llm.staging import packed, restored, staged, unpacked

#: Bytes of benchmark text that one job searches for. Its tables take about 130 times as much memory
#: in each Python worker.
BLOCK_BYTES = 2_000_000

HITS, ITEMS = "array<struct<start:int,end:int>>", "array<string>"
ARROW_HITS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters outside ASCII; A-Z count as lower case."""
    return WORD.findall((text or "").encode().lower())


class PhraseSearch:
    """Tables for phrases of one length, each with the items it occurs in."""

    def __init__(self, length: int, phrases: dict[tuple[bytes, ...], set[int]]):
        self.length, self.pair = length, min(2, length)
        self.jump = length - self.pair + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int]]] = defaultdict(dict)
        for phrase, items in phrases.items():
            for end in range(self.pair, length + 1):
                key = phrase[end - self.pair:end]
                self.shifts[key] = min(self.shifts.get(key, self.jump), length - end)
            self.buckets[phrase[-self.pair:]][phrase] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """First word and items of every occurrence."""
        end = self.length
        while end <= len(words):
            key = tuple(words[end - self.pair:end])
            shift = self.shifts.get(key, self.jump)
            if shift == 0:
                start = end - self.length
                items = self.buckets[key].get(tuple(words[start:end]))
                if items:
                    yield start, items
                shift = 1
            end += shift


def searches(texts: Iterable[str | None], window: int) -> list[PhraseSearch]:
    """One search for each phrase length: the windows, and items shorter than a window."""
    phrases: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in enumerate(texts):
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            phrases[length][tuple(words[start:start + length])].add(item)
    return [PhraseSearch(length, found) for length, found in phrases.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Add what each text shares with the benchmark, counted in words.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark
    window), ``n_items`` and ``item_ids`` (the items with such windows, sorted as
    strings), ``passages`` (start and end of each maximal stretch of hit words)
    and ``contaminated``. An item with fewer than ``window`` words is one window;
    null and empty texts have no words and match nothing. Items that repeat an id
    count once; an item without an id marks words but is not listed. Rows of
    ``docs`` are kept as they are, repeats included.

    The benchmark is the query set: it is searched for in blocks of bounded
    size, each in a job of its own that reads all texts.
    """
    found = _searched(docs, benchmark, window, text, item_text, item_id)
    n_hit = F.aggregate("_hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return unpacked(found, docs.columns, n_words=_count_words(F.col("_text")), n_hit=n_hit,
                    n_items=F.size("_items").cast("long"), item_ids=F.col("_items"),
                    passages=F.col("_hits"), contaminated=F.size("_hits") > 0)


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                    item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The documents that share no window with the benchmark, as they came."""
    found = _searched(docs, benchmark, window, text, item_text, item_id)
    return restored(found.filter(F.size("_hits") == 0), docs.columns)


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, text: str, item_text: str,
              item_id: str) -> DataFrame:
    """The packed rows of ``docs`` with the stretches of words and the items found."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"),
                             F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    context = docs.sparkSession.sparkContext
    rows = packed(docs, _text=F.coalesce(F.col(text), F.lit("")))
    if blocks == 1:
        return _scanned(rows, context.broadcast([tuple(item) for item in items.collect()]), window)
    rows = staged(rows.withColumn("_row", F.monotonically_increasing_id()), "benchmark")
    parts = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = context.broadcast([tuple(item) for item in part])
        hit = _scanned(rows.select("_row", "_text"), sent, window).filter(F.size("_hits") > 0)
        parts.append(staged(hit.drop("_text"), "benchmark"))
        sent.unpersist()
    together = reduce(DataFrame.union, parts).groupBy("_row").agg(
        F.flatten(F.collect_list("_hits")).alias("_hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_items")))).alias("_items"))
    found = staged(together.withColumn("_hits", F.pandas_udf(_merged, HITS)("_hits")), "benchmark")
    return rows.join(found, "_row", "left").withColumns({
        "_hits": F.coalesce("_hits", F.array().cast(HITS)),
        "_items": F.coalesce("_items", F.array().cast(ITEMS))})


def _scanned(rows: DataFrame, items: Broadcast, window: int) -> DataFrame:
    """``rows`` with what one block of the benchmark shares with ``_text``."""
    none = {"_hits": F.lit(None).cast(HITS), "_items": F.lit(None).cast(ITEMS)}
    return rows.mapInArrow(_searcher(items, window), rows.withColumns(none).schema)


def _count_words(text):
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++")).cast("long")


@lru_cache(maxsize=1)
def _tables(items: Broadcast, window: int) -> list[PhraseSearch]:
    """The search for a block, built once in each Python worker."""
    return searches((text for _, text in items.value), window)


def _searcher(items: Broadcast, window: int):
    """Scan batches of texts for one block of the benchmark and add what is found."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, ids = _tables(items, window), [item for item, _ in items.value]
        for batch in batches:
            hits, named = [], []
            for text in batch.column("_text"):
                words, stretches, names = words_of(text.as_py()), [], set()
                for start, end, items_ in sorted((start, start + table.length, items_)
                                                 for table in tables for start, items_ in table.find(words)):
                    if stretches and start <= stretches[-1]["end"]:
                        stretches[-1]["end"] = max(end, stretches[-1]["end"])
                    else:
                        stretches.append({"start": start, "end": end})
                    names.update(ids[i] for i in items_ if ids[i] is not None)
                hits.append(stretches)
                named.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hits, ARROW_HITS), pa.array(named, pa.list_(pa.string()))],
                names=[*batch.schema.names, "_hits", "_items"])
    return search


def _merged(hits: pd.Series) -> pd.Series:
    """Stretches found in several blocks, with those that touch joined into one."""
    return hits.map(lambda found: [{"start": run["start"], "end": run["end"]} for run in joined(
        ((hit["start"], hit["end"], hit["start"], hit["end"]) for hit in found), 1)])

"""Remove passages that an earlier document already has, by content-defined chunks.

A gear hash rolls over the bytes of a text; the text is cut behind white space
where one byte of the hash is small enough. The cuts depend only on the 16 bytes
before them, so a passage is cut alike wherever it stands, and an insertion
changes only the chunks it touches. Where some words in a row bring no cut, each
further word is one until the hash cuts again, so that monotonous passages have cuts
too. Single chunks recur by chance, the more the
larger the corpus, so what is compared by digest is each chunk together with as
many that follow as make up the least length of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.repeats import LAST_ID, joined, shared_keys
from daybook.llm.staging import staged

#: A random number for every byte.
GEAR = np.random.default_rng(1).integers(0, 1 << 16, 256, dtype=np.uint16)
#: Words of a chunk on average.
CHUNK_WORDS = 4
#: Words after a cut by the hash without another, from which on every word ends a chunk.
PATIENCE = 11
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

CHUNKS = "ends array<int>, words array<int>, digests array<long>, again array<boolean>"
RUNS = "array<struct<start:int,end:int,size:int>>"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The low 16 bits of the rolling hash after each byte, which the last 16 bytes decide.

    Each byte doubles the hash and adds its number; the sums over 2, 4, 8 and 16
    bytes are made from each other for all places at once.
    """
    rolled, width = GEAR[data], 1
    while width < 16:
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint16(width))
        width *= 2
    return rolled


def chunks(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of a text, one after the other, and the stretches that start with them.

    For each chunk the characters and the words up to its end. For each stretch
    (see ``last_chunks``) its 64-bit digest, and whether the text had the same
    before, apart from stretches that overlap it.
    """
    encoded = text.encode()
    data = np.frombuffer(encoded, np.uint8)
    space = WHITE_SPACE[data]
    word_ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    cuts = word_ends[cut_words(gear_hash(data)[word_ends] >> 8 < 256 // CHUNK_WORDS)] + 1
    ends = np.unique(np.append(cuts, len(data)))[0 if len(data) else 1:]
    starts = np.append(0, ends)[:-1]
    characters = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)[ends - 1]
    words = np.cumsum(~space & np.append(True, space)[:-1], dtype=np.int32)[ends - 1]
    last = last_chunks(words, least_words)
    digests = np.fromiter((xxhash.xxh3_64_intdigest(encoded[a:b].strip())
                           for a, b in zip(starts.tolist(), ends[last].tolist())), np.uint64).view(np.int64)
    _, first, same = np.unique(digests, return_index=True, return_inverse=True)
    return characters, words, digests, last[first[same]] < np.arange(len(last))


def cut_words(by_hash: np.ndarray) -> np.ndarray:
    """Whether each word ends a chunk: by the hash, or as none of the last ``PATIENCE`` words did."""
    at = np.arange(len(by_hash))
    return by_hash | (at - np.maximum.accumulate(np.where(by_hash, at, -1)) >= PATIENCE)


def last_chunks(words: np.ndarray, least_words: int) -> np.ndarray:
    """The last chunk of the shortest stretch of ``least_words`` words or more from each chunk on.

    Chunks too near to the end of the text start none.
    """
    last = np.searchsorted(words, np.append(0, words)[:-1] + least_words)
    return last[last < len(words)]


def repeated_passages(docs: DataFrame, least_words: int = 20, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """Passages of each document that a document with a smaller id, or the text itself, has before.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_repeated`` (words in the passages) and ``repeats`` (start and end in
    characters, and size in words). Each passage consists of stretches of at least
    ``least_words`` words that occur word for word before; those that touch are
    joined. A shared passage is found if that many words lie between two of its
    cuts, which 30 words more always fulfil. The first copy of a passage always stays. Null and empty texts have none. Rows with the same id are
    one document and do not repeat each other; documents without an id come last
    and are one as well.
    """
    def chunked(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([chunks(value, least_words) for value in batch],
                               columns=["ends", "words", "digests", "again"])

    def runs(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in columns:
            yield pd.Series([_runs(*row, least_words) for row in zip(*batch)], dtype=object)

    cut_up = F.pandas_udf(chunked, CHUNKS)(F.coalesce(F.col(text), F.lit("")))
    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(doc_id), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("text_key"),
        cut_up.alias("chunks")).select("row", "doc_id", "id", "text_key", "chunks.*"), "substrings")
    pieces = rows.select("row", "id", F.posexplode("digests").alias("at", "digest"))
    later = (pieces.join(shared_keys(pieces, "digest"), "digest").filter("id > first_id")
             .groupBy("row").agg(F.collect_list("at").alias("later")))
    repeats = F.pandas_udf(runs, RUNS)("ends", "words", "again", "later")
    return (rows.join(staged(later, "substrings"), "row", "left")
            .select("doc_id", "text_key",
                    F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(0)).alias("n_words"),
                    repeats.alias("repeats"))
            .select("doc_id", "text_key", "n_words", F.aggregate(
                "repeats", F.lit(0), lambda n, r: n + r["size"]).alias("n_repeated"), "repeats"))


def _runs(ends: np.ndarray, words: np.ndarray, again: np.ndarray, later: np.ndarray | None,
          least: int) -> list[dict]:
    """Joined stretches that were there before, in this text or another."""
    repeated = np.array(again, bool)
    if later is not None:
        repeated[later] = True
    last = last_chunks(words, least)
    return joined(((int(ends[i - 1]) if i else 0, int(ends[last[i]]), int(words[i - 1]) if i else 0,
                    int(words[last[i]])) for i in np.flatnonzero(repeated)), least)

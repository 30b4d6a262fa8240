"""Remove runs of lines that an earlier document already has, by winnowing.

Of every ``window`` lines in a row the one with the smallest hash is a
fingerprint, so two texts that share so many lines share one. Fewer lines in a row
have one as well if they hold many words, since a long passage may stand on a
single line. Only lines around fingerprints found in several documents are looked
at further: the match is extended both ways, window by window, against all
documents that have the same lines there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.repeats import LAST_ID, joined, shared_keys
from daybook.llm.staging import staged

WINDOWS = ("array<struct<fingerprint:long,digest:binary,start:int,end:int,before:int,after:int,"
           "again:boolean>>")
RUNS = "array<struct<start:int,end:int,size:int>>"
WHITE_SPACE = " \t\n\v\f\r"


def windows(text: str, window: int, least_words: int) -> list[dict]:
    """All runs of ``window`` lines with their fingerprint, digest and place.

    Runs of fewer lines are among them if they hold at least ``least_words`` words, and
    runs that such shorter ones cover are left out, as they repeat nothing more. Lines
    with so many words come first as fingerprints, since they are some already.
    Lines without a word are passed over, and white space around a line does not
    count. A text of fewer lines is one run. ``again`` marks a run that the text had
    before, apart from runs that overlap it.
    """
    lines, at = [], 0
    for line in text.split("\n"):
        if bare := line.strip(WHITE_SPACE):
            lines.append((xxhash.xxh64_intdigest(bare.encode()) - (1 << 63), bare, at, at + len(line) + 1))
        at += len(line) + 1
    words = [0, *accumulate(len(line[1].split()) for line in lines)]
    keys = [(after - before < least_words, line[0]) for line, before, after in zip(lines, words, words[1:])]
    most, found, seen = min(window, len(lines)), [], {}
    for size in range(1, most + 1):
        for first in range(len(lines) - size + 1):
            last = first + size
            if size < most and words[last] - words[first] < least_words:
                continue
            if size > 1 and min(words[last - 1] - words[first], words[last] - words[first + 1]) >= least_words:
                continue
            run = lines[first:last]
            digest = hashlib.blake2b("\n".join(line[1] for line in run).encode(), digest_size=16).digest()
            found.append({"fingerprint": min(keys[first:last])[1], "digest": digest,
                          "start": run[0][2], "end": min(run[-1][3], len(text)),
                          "before": first, "after": last,
                          "again": first >= seen.setdefault(digest, first) + size})
    return found


def repeated_lines(docs: DataFrame, window: int = 3, text: str = "text",
                   doc_id: str = "doc_id", least_words: int = 40) -> DataFrame:
    """Runs of lines of each document that one with a smaller id, or the text itself, has before.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_repeated`` (lines in
    the runs) and ``repeats`` (start and end in characters, and size in lines with
    words). Every run of at least ``window`` lines or ``least_words`` words is found; so
    is a shorter text that is repeated whole. The first copy always stays. Null and
    empty texts have none. Rows with the same id are one document and do not repeat
    each other; documents without an id come last and are one as well.
    """
    @F.pandas_udf(WINDOWS)
    def wound(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda value: windows(value, window, least_words))

    @F.pandas_udf(RUNS)
    def runs(pieces: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pieces:
            yield batch.map(lambda found: joined(
                ((p["start"], p["end"], p["before"], p["after"]) for p in found), 1))

    rows = staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(doc_id), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("text_key"),
        wound(F.coalesce(F.col(text), F.lit(""))).alias("windows")), "lines")
    prints = rows.select("id", F.explode(F.array_distinct("windows.fingerprint")).alias("fingerprint"))
    common = shared_keys(prints, "fingerprint").select("fingerprint")
    matched = staged(rows.select("row", "id", F.inline("windows")).join(common, "fingerprint"), "lines")
    place = F.struct("start", "end", "before", "after")
    later = (matched.join(shared_keys(matched, "digest"), "digest").filter("id > first_id")
             .groupBy("row").agg(F.collect_list(place).alias("later")))
    inside = F.transform(F.filter("windows", lambda w: w["again"]), lambda w: F.struct(
        *[w[name].alias(name) for name in ("start", "end", "before", "after")]))
    every = F.concat("inside", F.coalesce("later", F.array().cast(
        "array<struct<start:int,end:int,before:int,after:int>>")))
    # Without this selection the join would move all windows.
    return (rows.select("row", "doc_id", "text_key", inside.alias("inside"))
            .join(staged(later, "lines"), "row", "left")
            .select("doc_id", "text_key", runs(every).alias("repeats"))
            .select("doc_id", "text_key", F.aggregate(
                "repeats", F.lit(0), lambda n, r: n + r["size"]).alias("n_repeated"), "repeats"))

"""What the operators on repeated passages share: which copy is the first, and joined runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.staging import ROW, packed, restored, staged

#: Stands for a null id, so that documents without one come last.
LAST_ID = (1 << 63) - 1


def shared_keys(pieces: DataFrame, key: str) -> DataFrame:
    """Keys that occur in more than one document, with the smallest id, as a written table."""
    return staged(pieces.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                  .filter("first_id < last_id").select(key, "first_id"), "repeats")


def joined(pieces: Iterable[tuple[int, int, int, int]], least: int) -> list[dict]:
    """Runs of touching or overlapping pieces that hold ``least`` words or lines.

    A piece is its start and end in the text, and the words or lines before each. Pieces
    with only white space between them touch.
    """
    runs: list[list[int]] = []
    for start, end, before, after in sorted(pieces):
        if runs and before <= runs[-1][3]:
            runs[-1][1], runs[-1][3] = max(end, runs[-1][1]), max(after, runs[-1][3])
        else:
            runs.append([start, end, before, after])
    return [{"start": start, "end": end, "size": after - before}
            for start, end, before, after in runs if after - before >= least]


def cut(text: str, runs: Iterable[dict]) -> str:
    """The text without the given runs."""
    kept, at = [], 0
    for run in runs:
        kept.append(text[at:run["start"]])
        at = run["end"]
    return "".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, repeats: DataFrame, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """The documents with the passages in ``repeats`` cut out of their texts.

    ``repeats`` is what the search for repeated passages or lines returned for
    ``docs``. Null texts stay null.
    """
    @F.pandas_udf("string")
    def shortened(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, runs in columns:
            yield pd.Series([value if found is None else cut(value, found)
                             for value, found in zip(texts, runs)], dtype=object)

    key = ["_id", "_text_key"]
    found = (repeats.filter(F.size("repeats") > 0)
             .select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id"),
                     F.col("text_key").alias("_text_key"), F.col("repeats").alias("_repeats"))
             .dropDuplicates(key))
    rows = packed(docs, _id=F.coalesce(F.col(doc_id), F.lit(LAST_ID)), _text_key=F.xxhash64(text))
    at = f"{ROW}{docs.columns.index(text)}"
    return restored(rows.join(found, key, "left").withColumn(at, shortened(at, "_repeats")),
                    docs.columns)

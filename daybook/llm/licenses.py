"""Find license names and notices in texts by diagonal voting.

Every run of a few words of a text has a hash, and Spark joins all of them to the
places of the same run in the license templates. A copy of a template lies on one
diagonal: the place in the text less the place in the template is the same for all of its
runs. The runs are counted by diagonal; diagonals next to each other, which come from
words put in or left out, are merged; and what is left is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.decontamination import words_of
from daybook.llm.staging import packed, staged, unpacked

#: Names by which texts refer to a license, and its label.
NAMES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: Opening words of the notices that the licenses ask for, and their label.
NOTICES = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction", "mit"),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted", "isc"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
]

#: Words of a run; a shorter template is one run.
RUN = 4
#: Diagonals so close are one copy with words put in or left out.
DRIFT = 5
#: Words hashed at once, which bounds the memory for very long texts.
HASHED_TOGETHER = 250_000

_random = np.random.default_rng(20)
#: A random number for each byte of a word (A-Z as a-z; zero for what separates words), and odd
#: factors for the place of a byte in its word and of a word in its run.
BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 0
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
PLACES = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

SPANS = "array<struct<kind:string,label:string,start:int,end:int,share:double>>"


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts that lie one after the other, and the first word of each text."""
    inside = (BYTES > 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[-1]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), HASHED_TOGETHER):
        some = starts[at:at + HASHED_TOGETHER]
        end = starts[at + HASHED_TOGETHER] if at + HASHED_TOGETHER < len(starts) else len(data)
        lengths = np.diff(some, append=end)
        place = np.arange(some[0], end) - np.repeat(some, lengths)
        hashes[at:at + HASHED_TOGETHER] = np.add.reduceat(
            BYTES[data[some[0]:end]] * PLACES[place % len(PLACES)], some - some[0])
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    runs = max(0, len(words) - length + 1)
    return sum((words[i:i + runs] * PLACES[i] for i in range(length)), np.zeros(runs, np.uint64)).view(np.int64)


def _template_runs(templates: list[tuple[str, str, str]]) -> list[tuple[int, int, int, int]]:
    """Length and hash of each run of the templates, with template and place."""
    found = []
    for number, (_, text, _) in enumerate(templates):
        data = np.frombuffer(text.encode(), np.uint8)
        words, _ = word_hashes(data, np.array([0, len(data)]))
        length = min(RUN, len(words))
        found += [(length, run, number, place) for place, run in enumerate(run_hashes(words, length).tolist())]
    return found


def find_licenses(docs: DataFrame, names: list[tuple[str, str]] = NAMES, notices: list[tuple[str, str]] = NOTICES,
                  least_share: float = 0.7, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``n_words`` and ``licenses``, the places of license names and notices in each text.

    Words are runs of digits, letters and characters outside ASCII; A-Z count as lower
    case. A place has its ``kind`` ('name' or 'notice'), ``label``, first word ``start``,
    ``end`` after the last one, and the ``share`` of the template's words found there. A name
    must stand there in full, a notice to ``least_share`` at least. Places are in the order of
    the text and may overlap. Null and empty texts have no words. Rows of ``docs`` are
    kept, repeats included; a column that is in the way of a new one is replaced.
    """
    templates = [("name", *name) for name in names] + [("notice", *notice) for notice in notices]
    templates = [one for one in templates if words_of(one[1])]
    spark = docs.sparkSession
    # The templates are a short list that the caller holds, so every task can have all of their runs.
    runs = F.broadcast(spark.createDataFrame(_template_runs(templates),
                                             "length int, run long, template int, place int"))
    lengths = sorted({min(RUN, len(words_of(one[1]))) for one in templates})
    key = ["_id", "_text_key"]
    keys = {"_id": F.col(doc_id).cast("string"), "_text_key": F.xxhash64(text)}

    texts = docs.select(*[column.alias(name) for name, column in keys.items()], F.col(text).alias("text"))
    hashed = texts.filter("text <> ''").mapInArrow(
        _hasher(lengths), "_id string, _text_key long, " + ", ".join(f"runs_{n} array<long>" for n in lengths))
    by_length = F.explode(F.array(*[F.struct(F.lit(n).alias("length"), F.col(f"runs_{n}").alias("runs"))
                                    for n in lengths]))
    hits = (hashed.select(*key, by_length.alias("all"))
            .select(*key, "all.length", F.posexplode("all.runs").alias("at", "run"))
            .join(runs, ["length", "run"])
            .select(*key, "template", "place", (F.col("at") - F.col("place")).alias("diagonal")).distinct())
    votes = hits.groupBy(*key, "template", "diagonal").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    voted = staged(votes.groupBy(*key).agg(F.collect_list(F.struct("template", "diagonal", "first", "last"))
                                           .alias("_diagonals")), "licenses").withColumnRenamed("_id", "_found_id")

    rows = packed(docs, _text=F.col(text), **keys)
    found = rows.join(voted.withColumnRenamed("_text_key", "_found_key"),
                      F.col("_id").eqNullSafe(F.col("_found_id")) & (F.col("_text_key") == F.col("_found_key")), "left")
    places = _verifier(templates, least_share)(F.when(F.col("_diagonals").isNotNull(), F.col("_text")), "_diagonals")
    return unpacked(found, docs.columns, n_words=_count_words("_text"), licenses=places)


def _count_words(text: str):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++")), F.lit(0)).cast("long")


def _hasher(lengths: list[int]):
    """Hashes of the runs of each text, a list for every length of run."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            words, edges = word_hashes(data, offsets - offsets[0])
            columns = []
            for length in lengths:
                runs = run_hashes(words, length)
                last = np.repeat(edges[1:], np.diff(edges))[:len(runs)]
                inside = np.arange(len(runs)) + length <= last
                counts = np.maximum(np.diff(edges) - length + 1, 0)
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(runs[inside])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                             ["_id", "_text_key", *(f"runs_{n}" for n in lengths)])
    return hashed


def _verifier(templates: list[tuple[str, str, str]], least_share: float):
    """Places of the templates on the diagonals of a text."""
    phrases = [words_of(text) for _, text, _ in templates]

    @F.pandas_udf(SPANS)
    def verified(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, diagonals in columns:
            yield pd.Series([[] if found is None else places(words_of(text), found)
                             for text, found in zip(texts, diagonals)], dtype=object)

    def places(words: list[bytes], diagonals: list[dict]) -> list[dict]:
        found = []
        for number, segments in merged(diagonals):
            kind, _, label = templates[number]
            phrase = phrases[number]
            pairs = {place: diagonal + place for diagonal, first, last in segments
                     for place in range(first, min(len(phrase), last + RUN))
                     if diagonal + place < len(words) and words[diagonal + place] == phrase[place]}
            share = len(pairs) / len(phrase)
            if share >= (1 if kind == "name" else least_share):
                found.append({"kind": kind, "label": label, "start": min(pairs.values()),
                              "end": max(pairs.values()) + 1, "share": share})
        return sorted(found, key=lambda one: (one["start"], one["end"], one["kind"], one["label"]))
    return verified


def merged(diagonals: list[dict]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Diagonals of one copy of a template each: near each other, and later in text and template."""
    copies: list[tuple[int, list[tuple[int, int, int]]]] = []
    open_: list[tuple[int, list[tuple[int, int, int]]]] = []
    for one in sorted(diagonals, key=lambda d: (d["template"], d["diagonal"] + d["first"], d["diagonal"])):
        segment = one["diagonal"], one["first"], one["last"]
        open_ = [copy for copy in open_ if copy[0] == one["template"]
                 and sum(copy[1][-1][::2]) + 2 * RUN + DRIFT >= one["diagonal"] + one["first"]]
        for _, segments in open_:
            diagonal, _, last = segments[-1]
            if last < one["first"] and abs(diagonal - one["diagonal"]) <= DRIFT:
                segments.append(segment)
                break
        else:
            copies.append((one["template"], [segment]))
            open_.append(copies[-1])
    return copies

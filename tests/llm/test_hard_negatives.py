"""Hard negatives against scores of all pairs, on small tables built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from daybook.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows):
    """Result for anchors with even ids, from the scores of all pairs."""
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or vector is None or label is None:
            continue
        if all(x is not None and np.isfinite(x) for x in vector):
            whole = [int(np.floor(256 * float(np.float32(x)))) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % 2:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items())
        positives = [(i, -s) for s, i in scored if usable[i][0] == label and i != anchor][:5]
        for positive, score in positives:
            hard = [(i, -s) for s, i in scored if usable[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard[:3], 1)]
    return sorted(found)


def mined(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(row) for row in mining.hard_negatives(frame, F.col("vec_id") % 2 == 0).collect())


def test_equals_scores_of_all_pairs_with_ties_copies_and_odd_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) / 3).tolist(), int(rng.integers(3)), "clash") for i in range(240)]
    same = rows[0][1]
    rows += [(1000 + i, same, i % 3, None) for i in range(90)]
    rows += [(2000, None, 1, None), (2001, [1.0, None], 1, None), (2002, [float("nan")] * 8, 1, None),
             (2004, [0.5, 0.5], 1, None), (2006, [], 2, None), (2008, same, None, None), (None, same, 1, None),
             (4, rows[9][1], 0, None), (4, rows[4][1], 2, None)]
    assert mined(spark, rows) == plain(rows)


def test_empty_tables_and_single_labels_have_no_negatives(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(i, [1.0, 0.5], 1, None) for i in range(6)]) == []


def test_the_search_skips_cells_that_cannot_matter():
    rng = np.random.default_rng(1)
    centres = np.round(rng.normal(size=(20, 16)) * 300)
    rows = np.repeat(centres, 1000, axis=0) + rng.integers(-3, 4, size=(20_000, 16))
    index = mining.CellIndex(np.arange(20_000), np.zeros(20_000), rows)
    scored = []
    plain_scores = index._scored
    index._scored = lambda *args: scored.extend(args[-1]) or plain_scores(*args)
    [best] = index.best(rows[0], np.ones(20_000, bool), [(-np.inf, np.inf)], 5)
    expected = sorted(zip(-(rows @ rows[0]), range(20_000)))[:5]
    assert best == [(-score, i) for score, i in expected]
    assert sum(end - start for start, end in scored) < 10_000

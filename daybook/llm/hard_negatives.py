"""Hard negatives: rows of another label that score just below an anchor's own kind.

The rows are dealt into blocks of bounded size. Each block is an inverted
multi-index: a codebook for either half of the components puts every row into one
of the cells that two codewords form. For an anchor, a heap merges the two lists
of half scores and so visits the cells by the highest score that any of their rows
can have, radii of the codewords included. The search of a block ends once no
cell left can change the result, which is therefore exact. Spark deals out the blocks
and the anchors, and picks the best of what the blocks found.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.staging import staged

#: Rows of a block and anchors searched for together, at most, about.
BLOCK_ROWS = 200_000
ANCHOR_ROWS = 500_000
#: Blocks at least, so that small tables use several cores too.
LEAST_BLOCKS = 8
#: Rows of a cell on average, and rows scored between two looks at the bounds.
CELL_ROWS = 200
SCORED_TOGETHER = 2048
#: Rows of a block that a codebook is fitted on, at most.
FITTED_ROWS = 4096

FOUND = "anchor long, positive long, positive_score long, found long, score long"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and positive, and their scores.

    A component x counts as ``floor(scale * x)``, and the score of two rows is the
    inner product of these integers. Higher scores come first, equal ones by id. The
    positives of an anchor are its first ``positives`` other rows with its label. For each
    of them, the first ``negatives`` rows with another label are returned whose score is
    ``lowest`` to ``highest`` percent of the positive's, both included.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or vector, and
    rows with a null or non-finite component, take no part. Of rows that repeat an id,
    the one with the least label and vector counts. A shorter vector is filled up with
    zeros. An empty table has no negatives. Other columns do not matter. Scores are exact below 2**53.
    """
    rows = staged(vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                 F.col(vector).alias("vector"),
                                 F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
                  .filter("id is not null and label is not null and vector is not null"), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = max(LEAST_BLOCKS, n_rows // BLOCK_ROWS + 1)
    parts = n_anchors // ANCHOR_ROWS + 1
    asked = rows.filter("is_anchor").drop("is_anchor")
    everything = F.lit(None).cast("array<struct<id:long,score:long>>")

    own_kind = _best(_searched(rows, asked.withColumn("positives", everything), blocks, parts,
                               positives, lowest, highest, scale), ["anchor"], positives)
    wanted = own_kind.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("found").alias("id"), "score")).alias("positives"))
    others = _best(_searched(rows, asked.join(wanted, "id"), blocks, parts, negatives, lowest,
                             highest, scale), ["anchor", "positive"], negatives)
    return others.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"),
                         F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))


def _best(found: DataFrame, group: list[str], count: int) -> DataFrame:
    """The first ``count`` finds of each group; every block gives it that many at most."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "found")
    return staged(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count), "found")


def _searched(rows: DataFrame, asked: DataFrame, blocks: int, parts: int, count: int, lowest: int,
              highest: int, scale: int) -> DataFrame:
    """What every block finds for every anchor.

    Anchors are few beside the rows: they are sent to all blocks, and the rows once
    for each part of the anchors.
    """
    key = ["block", "part"]
    indexed = (rows.drop("is_anchor").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    sent = (asked.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(parts)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    sent = sent.toDF(*sent.columns)  # columns of their own, as both sides come from one table

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            index = CellIndex(*_usable(left, scale))
            ids, labels, vectors, kept = _usable(right, scale, positions=True)
            given = right.column("positives").take(pa.array(kept)).to_pylist()
            for anchor, kind, query, known in zip(ids.tolist(), labels.tolist(), vectors, given):
                if known is None:
                    wanted = (index.labels == kind) & (index.ids != anchor)
                    windows = [(-np.inf, np.inf)]
                else:
                    wanted = index.labels != kind
                    windows = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in known]
                for at, best in enumerate(index.best(query, wanted, windows, count)):
                    own = (known[at]["id"], known[at]["score"]) if known else (None, None)
                    out += [(anchor, *own, found, int(score)) for score, found in best]
        return pa.Table.from_arrays(
            [pa.array(column, pa.int64()) for column in (zip(*out) if out else [[]] * 5)],
            ["anchor", "positive", "positive_score", "found", "score"])

    return indexed.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(search, FOUND)


def _usable(table: pa.Table, scale: int, positions: bool = False) -> tuple:
    """Ids, labels and whole-number vectors of the rows that take part, one for each id."""
    table = table.combine_chunks()
    vectors = table.column("vector").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.floor(values * scale)
    ids = table.column("id").to_numpy()
    labels = table.column("label").to_numpy()
    kept = np.flatnonzero(np.isfinite(matrix).all(axis=1))
    if len(np.unique(ids[kept])) < len(kept):
        kept = np.array(sorted(kept, key=lambda i: (ids[i], labels[i], matrix[i].tolist())))
        kept = kept[np.unique(ids[kept], return_index=True)[1]]
    found = ids[kept], labels[kept], matrix[kept]
    return (*found, kept) if positions else found


class CellIndex:
    """The rows of a block, sorted into cells of two codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        words = max(1, round((len(rows) / CELL_ROWS) ** 0.5))
        self.half = rows.shape[1] // 2
        self.codebooks, cell = [], np.zeros(len(rows), np.int64)
        for part in (rows[:, :self.half], rows[:, self.half:]):
            centres, radii, codes = codebook(part, words)
            self.codebooks.append((centres, radii))
            cell = cell * words + codes
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.starts = np.searchsorted(cell[order], np.arange(words * words + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows, as start and end, by the highest score that their rows can reach."""
        halves = []
        for (centres, radii), part in zip(self.codebooks, (query[:self.half], query[self.half:])):
            bounds = centres @ part + radii * np.sqrt(part @ part)
            order = np.argsort(-bounds)
            halves.append((order.tolist(), bounds[order].tolist()))
        (first, high), (second, low) = halves
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(low):
                heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high):
                heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            cell = first[i] * len(second) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                # Scores are whole numbers, so half a point covers the rounding of the bound.
                yield 0.5 - bound, self.starts[cell], self.starts[cell + 1]

    def best(self, query: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]],
             count: int) -> list[list[tuple[float, int]]]:
        """For each window of scores, the first ``count`` wanted rows as (score, id)."""
        best: list[list[tuple[float, int]]] = [[] for _ in windows]
        waiting: list[tuple[int, int]] = []
        size = 0
        for bound, start, end in self.cells(query):
            if size >= SCORED_TOGETHER:
                best, waiting, size = self._scored(query, wanted, windows, count, best, waiting), [], 0
                if all(bound < low or (len(found) == count and found[-1][0] > bound)
                       for found, (low, _) in zip(best, windows)):
                    return best
            waiting.append((start, end))
            size += end - start
        return self._scored(query, wanted, windows, count, best, waiting)

    def _scored(self, query, wanted, windows, count, best, waiting):
        """``best`` after the rows of the waiting cells."""
        if not waiting:
            return best
        scores = np.concatenate([self.rows[start:end] @ query for start, end in waiting])
        ids = np.concatenate([self.ids[start:end] for start, end in waiting])
        keep = np.concatenate([wanted[start:end] for start, end in waiting])
        scores, ids = scores[keep], ids[keep]
        merged = []
        for found, (low, high) in zip(best, windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > count:
                least = np.partition(scores[inside], -count)[-count]
                inside = inside[scores[inside] >= least]
                inside = inside[np.lexsort((ids[inside], -scores[inside]))[:count]]
            found = found + list(zip(scores[inside].tolist(), ids[inside].tolist()))
            merged.append(sorted(found, key=lambda one: (-one[0], one[1]))[:count])
        return merged


def codebook(rows: np.ndarray, words: int, turns: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, their radii, and the nearest centre of each row, by a few turns of k-means."""
    sample = rows[np.linspace(0, len(rows) - 1, min(len(rows), FITTED_ROWS)).astype(int)]
    centres = sample[np.linspace(0, len(sample) - 1, words).astype(int)]
    for _ in range(turns):
        codes = _nearest(sample, centres)
        for word in np.unique(codes):
            centres[word] = sample[codes == word].mean(axis=0)
    codes = _nearest(rows, centres)
    radii = np.zeros(words)
    np.maximum.at(radii, codes, np.sqrt(((rows - centres[codes]) ** 2).sum(axis=1)))
    return centres, radii, codes


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

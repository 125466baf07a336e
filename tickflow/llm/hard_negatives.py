"""Hard-negative mining: for every anchor and positive, the likest rows of other labels that are not too like.

Vectors are stored in blocks along a Hilbert curve, so that a block holds vectors close to each other.  Each block keeps the
least and greatest value of every dimension (its zone).  Interval arithmetic on the zones bounds the score of an
anchor with anything in a block; a block is read only if some anchor's score window can lie within the bounds.

A vector's components count as floor(scale * x), a score is the inner product of such vectors, and ties go to the
smaller vec_id.  Left out are rows with a null vec_id or label, and vectors that are null or empty or hold a null or
non-finite component.  Vectors of different lengths never meet.  A candidate that the table repeats counts as often as it
stands there; of an anchor's rows only one asks.  A score beyond 64 bits in the result stops the job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.hilbert import hilbert_keys
from tickflow.llm.vector_arrays import MOST, NONE, exact_scores, fitting, matrices, whole_vectors
from tickflow.sources.workspace import materialize, new_work_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Percent of the positive's score that a negative must and may reach.
LOWEST, HIGHEST = 30, 90

#: Anchors that are searched at once; the bound of what the driver holds.
ANCHOR_GROUP = 2048

_BLOCK_ROWS = 1024
_BITS = 4
_RUNS = 64  # intervals of block numbers in a filter
_PART_BITS = 32

_BLOCKS = "block long, n long, size int, least binary, greatest binary, ids binary, labels binary, vectors binary"


def store_blocks(whole: DataFrame) -> DataFrame:
    """The vectors as stored blocks of up to 1,024 neighbours along the curve, each with its zone."""
    ranges = whole.select("v", F.posexplode("v").alias("i", "x")).groupBy(F.size("v").alias("size"), "i").agg(F.min("x").alias("least"), F.max("x").alias("greatest"))
    grid: dict[int, np.ndarray] = {}
    for r in ranges.orderBy("size", "i").collect():
        grid[r["size"]] = np.vstack([grid.get(r["size"], np.zeros((0, 2))), [[r.least, r.greatest]]])

    def keyed(batches):
        for batch in batches:
            keys = np.empty(batch.num_rows, object)
            for rows, matrix in matrices(batch, batch.num_rows):
                least, greatest = grid[matrix.shape[1]].T
                share = (matrix / 2 - least / 2) / np.maximum(greatest / 2 - least / 2, 1)
                keys[rows] = hilbert_keys(np.minimum((share * (1 << _BITS)).astype(np.uint32), (1 << _BITS) - 1), _BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])

    def cut(batches):
        number = TaskContext.get().partitionId() << _PART_BITS
        for batch in batches:
            ids, labels = (batch.column(name).to_numpy() for name in ("vec_id", "label"))
            for rows, matrix in matrices(batch, _BLOCK_ROWS):
                parts = [matrix.min(axis=0), matrix.max(axis=0), ids[rows], labels[rows], matrix]
                first = [pa.array([number]), pa.array([len(rows)]), pa.array([matrix.shape[1]], pa.int32())]
                yield pa.RecordBatch.from_arrays([*first, *(pa.array([x.tobytes()], pa.binary()) for x in parts)], [c.split()[0] for c in _BLOCKS.split(", ")])
                number += 1

    along = materialize(whole.mapInArrow(keyed, "vec_id long, label long, v array<double>, key binary"), "curve-keys")
    # Equal vectors have equal keys: the id deals a great many of them out over several tasks.
    blocks = along.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key").mapInArrow(cut, _BLOCKS)
    path = new_work_dir(whole.sparkSession, "vector-blocks")
    blocks.write.option("parquet.block.size", 16 << 20).parquet(path)
    return whole.sparkSession.read.schema(blocks.schema).parquet(path)


@dataclass
class Windows:
    """Score windows [low, high] of anchors: row i asks for anchor[i]; anchors are rows of a matrix."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _score_bounds(matrix: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a vector between `least` and `greatest`."""
    up, down = np.maximum(matrix, 0), np.minimum(matrix, 0)
    with np.errstate(over="ignore", invalid="ignore"):
        slack = 1e-9 * (np.abs(matrix) @ np.maximum(np.abs(least), np.abs(greatest)))
        low, high = up @ least + down @ greatest - slack, up @ greatest + down @ least + slack
    return np.fmin(np.nan_to_num(low, nan=-np.inf, neginf=-np.inf), MOST), np.fmax(np.nan_to_num(high, nan=np.inf, posinf=np.inf), NONE)


def _best(window: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the k best entries of each window, and their places from 0."""
    order = np.lexsort((ids, ~scores, window))
    sorted_windows = window[order]
    first = np.flatnonzero(np.diff(sorted_windows, prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff([*first, len(order)]))
    return order[place < k], place[place < k]


class _Search:
    """The k best scores of every window so far, over the blocks that one task reads."""

    def __init__(self, asked: Windows, same_label: bool, k: int):
        self.asked, self.same_label, self.k = asked, same_label, k
        self.ids = np.zeros((len(asked.anchor), k), np.int64)
        self.scores = np.full((len(asked.anchor), k), NONE, np.int64)

    def wanted(self, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """Windows that some vector between these bounds may enter."""
        low, high = _score_bounds(self.asked.matrix, least, greatest)
        low, high = low[self.asked.anchor], high[self.asked.anchor]
        return np.flatnonzero((high >= np.maximum(self.asked.low, self.scores[:, -1])) & (low <= self.asked.high))

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: np.ndarray) -> None:
        anchors, place = np.unique(self.asked.anchor[windows], return_inverse=True)
        scores = exact_scores(self.asked.matrix[anchors], vectors)
        fits = ((self.asked.labels[anchors][:, None] == labels) == self.same_label) & (self.asked.ids[anchors][:, None] != ids)
        scores[~fits] = NONE
        for i in range(0, len(windows), 1024):
            own, part = windows[i : i + 1024], scores[place[i : i + 1024]]
            low = np.maximum(np.maximum(self.asked.low[own], self.scores[own, -1]), NONE + 1)
            part = np.where((part >= low[:, None]) & (part <= self.asked.high[own][:, None]), part, NONE)
            if part.shape[1] > self.k:
                kth = np.partition(part, part.shape[1] - self.k, axis=1)[:, part.shape[1] - self.k]
                part = np.where(part >= kth[:, None], part, NONE)
            row, column = np.nonzero(part != NONE)
            touched = np.unique(row)
            held = np.repeat(touched, self.k)
            window = np.concatenate([held, row])
            all_ids = np.concatenate([self.ids[own[touched]].ravel(), ids[column]])
            all_scores = np.concatenate([self.scores[own[touched]].ravel(), part[row, column]])
            order, rank = _best(window, all_ids, all_scores, self.k)
            self.ids[own[window[order]], rank], self.scores[own[window[order]], rank] = all_ids[order], all_scores[order]


def _seeded(asked: Windows, same_label: bool, k: int) -> Windows:
    """Raise each window's low end to its k-th best score among the anchors, which are candidates too."""
    search = _Search(asked, same_label, k)
    search.read(asked.ids, asked.labels, asked.matrix, np.arange(len(asked.anchor)))
    return replace(asked, low=np.maximum(asked.low, search.scores[:, -1]))


def _needed_runs(blocks: DataFrame, asked: Windows, same_label: bool) -> list[tuple[int, int]]:
    """At most 64 intervals of block numbers that cover all blocks whose zone some window can reach."""

    def run(batches):
        search, ends = _Search(asked, same_label, 1), {}
        for batch in batches:
            for block in batch.to_pylist():
                least, greatest = (np.frombuffer(block[name], "<f8") for name in ("least", "greatest"))
                if block["size"] == asked.matrix.shape[1] and len(search.wanted(least, greatest)):
                    number = block["block"]
                    first, last = ends.get(number >> _PART_BITS, (number, number))
                    ends[number >> _PART_BITS] = min(first, number), max(last, number)
        yield pa.RecordBatch.from_arrays([pa.array([end[i] for end in ends.values()], pa.int64()) for i in (0, 1)], ["first", "last"])

    found = blocks.select("block", "size", "least", "greatest").mapInArrow(run, "first long, last long")
    parts = found.groupBy(F.shiftright("first", _PART_BITS)).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    runs = sorted((r["first"], r["last"]) for r in parts.collect())
    while len(runs) > _RUNS:
        i = min(range(len(runs) - 1), key=lambda i: runs[i + 1][0] - runs[i][1])
        runs[i : i + 2] = [(runs[i][0], runs[i + 1][1])]
    return runs


def search(blocks: DataFrame, asked: Windows, same_label: bool, k: int) -> DataFrame:
    """For each window the first k rows of the same label (or of others): window (its number), rank, vec_id, score."""
    asked = _seeded(asked, same_label, k)
    needed = F.lit(False)
    for first, last in _needed_runs(blocks, asked, same_label):
        needed = needed | F.col("block").between(first, last)

    def run(batches):
        found = _Search(asked, same_label, k)
        for batch in batches:
            for block in batch.to_pylist():
                least, greatest, vectors = (np.frombuffer(block[name], "<f8") for name in ("least", "greatest", "vectors"))
                if block["size"] == asked.matrix.shape[1] and len(windows := found.wanted(least, greatest)):
                    ids, labels = (np.frombuffer(block[name], "<i8") for name in ("ids", "labels"))
                    found.read(ids, labels, vectors.reshape(len(ids), -1), windows)
        window, place = np.nonzero(found.scores != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (window, found.ids[window, place], found.scores[window, place])], ["window", "vec_id", "score"])

    best = blocks.where(needed).select("size", "least", "greatest", "ids", "labels", "vectors").mapInArrow(run, "window long, vec_id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("window", "rank", "vec_id", fitting("score").alias("score"))


def _negative_windows(asked: Windows, positives: list, lowest: int, highest: int) -> tuple[Windows, list]:
    """A window for each positive that leaves room for negatives, and those positives."""
    hundreds, rest = np.divmod(np.array([r.score for r in positives], np.int64), 100)
    low = lowest * hundreds - (-lowest * rest) // 100
    high = highest * hundreds + highest * rest // 100
    open_ones = np.flatnonzero(low <= high)
    anchors = np.array([r.window for r in positives], np.int64)[open_ones]
    return replace(asked, anchor=anchors, low=low[open_ones], high=high[open_ones]), [positives[i] for i in open_ones.tolist()]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives from vectors (vec_id, label, embedding) for the rows that the condition `anchors` picks.

    An anchor's positives are its best-scoring rows of the same label.  For each, the best-scoring rows of other labels
    whose score lies between `lowest` and `highest` percent of the positive's come back: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.  Anchors are searched in groups; each group's result is stored before the next.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale, "label")
    blocks = store_blocks(whole)
    asking = whole.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    asking = materialize(asking.withColumn("size", F.size("v")), "anchors")
    out, schema = new_work_dir(spark, "hard-negatives"), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{out}/turn=0")
    turn = 0
    for r in asking.groupBy("size").count().collect():
        groups = math.ceil(r["count"] / ANCHOR_GROUP)
        for i in range(groups):
            group = asking.where((F.col("size") == r["size"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == i)).collect()
            if not group:
                continue
            ids, labels = (np.array([getattr(a, name) for a in group], np.int64) for name in ("vec_id", "label"))
            every = np.arange(len(group))
            asked = Windows(ids, labels, np.array([a.v for a in group]), every, np.full(len(group), NONE + 1), np.full(len(group), MOST))
            asked, found = _negative_windows(asked, search(blocks, asked, True, positives).collect(), lowest, highest)
            if not found:
                continue
            pairs = [(n, int(ids[p.window]), p.vec_id, p.score) for n, p in enumerate(found)]
            named = spark.createDataFrame(pairs, "window long, anchor_id long, positive_id long, positive_score long")
            mined = search(blocks, asked, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            turn += 1
            mined.join(named, "window").select(*[c.split()[0] for c in schema.split(", ")]).write.parquet(f"{out}/turn={turn}")
    return spark.read.schema(schema).parquet(f"{out}/turn=*")

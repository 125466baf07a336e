"""Importance resampling: draw the documents that resemble a target text collection.

Texts are bags of hashed features: all runs of one to three consecutive words.  A feature's gain is the logarithm of
how much more frequent its bucket is in the target than in the corpus; a document's weight is the sum of its gains.
Random (Gumbel) noise, fixed by the document's id, turns the highest scores into a draw without
replacement.  The score that just gets in is found by a distributed quickselect, so only the drawn documents are sorted.

Null and empty texts have no features and the weight 0.  Documents without a doc_id get no score and are never
drawn.  A row that the table repeats takes part as often as it stands there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.crc_arrays import run_checksums
from tickflow.llm.text_arrays import LOWER, PLAIN_WORD, find_words, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
DRAWN_PERCENT = 5
LEAST_WORDS = 20
SEED = 42

_PIVOTS = 32
_ROW_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def _feature_buckets(piece, buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """First word of every row, and the bucket of each run of 1, 2, ... words by its first word (runs across rows included)."""
    data = LOWER[piece.data]
    words = find_words(data, piece.offsets, PLAIN_WORD)
    return words.offsets, [c % np.uint32(buckets) for c in run_checksums(data, words.starts, words.ends, LONGEST_RUN)]


def count_features(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task adds up its own before Spark sums them."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in text_slices(batch.column(0)):
                offsets, runs = _feature_buckets(piece, buckets)
                row = np.repeat(np.arange(piece.rows), np.diff(offsets))
                for n, found in enumerate(runs):
                    counts += np.bincount(found[row[n:] == row[: len(row) - n]], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    whole = np.zeros(buckets, np.int64)
    for r in counted.collect():
        whole[r.bucket] = r.n
    return whole


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of the smoothed shares in target and corpus, rounded down."""
    more_corpus, more_target = (float(x.sum()) + len(x) for x in (corpus, target))
    ratios = zip(target.tolist(), corpus.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * more_corpus / ((s + 1) * more_target))) for t, s in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches):
        for batch in batches:
            columns = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
            for piece in text_slices(batch.column(1)):
                offsets, runs = _feature_buckets(piece, len(gains))
                first, last = offsets[:-1], offsets[1:]
                own = [last - first, np.zeros(piece.rows, np.int64), np.zeros(piece.rows, np.int64)]
                for n, found in enumerate(runs):
                    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(gains[found])])
                    stop = np.maximum(last - n, first)
                    own[1] += stop - first
                    own[2] += np.where(stop > first, sums[np.minimum(stop, len(found))] - sums[np.minimum(first, len(found))], 0)
                for whole, part in zip(columns, own, strict=True):
                    whole[piece.first_row : piece.first_row + piece.rows] = part
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a standard Gumbel value drawn from the id's digest, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _before(score: int, doc_id: int) -> Column:
    """Rows that come before this key: higher scores first, then smaller ids."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def _is(score: int, doc_id: int) -> Column:
    return (F.col("score") == score) & (F.col("doc_id") == doc_id)


def kth_key(scored: DataFrame, k: int) -> tuple[int, int]:
    """score and doc_id of the k-th row (from 1) by falling score, then rising id.

    Every round picks random rows as pivots and counts exactly how many rows come before each and how many equal it;
    only the rows between two neighbouring pivots stay.  Nothing is sorted or moved but the pivots.
    """
    left, turn = scored.select("score", "doc_id"), 0
    while True:
        drawn = left.orderBy(F.xxhash64("doc_id", F.lit(turn))).limit(_PIVOTS).distinct().collect()
        if not drawn:
            raise ValueError("there are fewer rows than k")
        pivots = sorted(((r.score, r.doc_id) for r in drawn), key=lambda p: (-p[0], p[1]))
        counted = left.agg(*[F.count_if(test(*p)) for p in pivots for test in (_before, _is)]).first()
        passed, after = 0, None
        for p, before, equal in zip(pivots, counted[::2], counted[1::2], strict=True):
            if k <= before:
                left = left.where(_before(*p))
                break
            if k <= before + equal:
                return p
            passed, after = before + equal, p
        if after:
            left = left.where(~_before(*after) & ~_is(*after))
        k, turn = k - passed, turn + 1


def ranked(rows: DataFrame) -> DataFrame:
    """rows by falling score, then rising id, with their rank from 1; sorted in ranges, none of them in one task."""
    placed = materialize(rows.orderBy(F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("part", F.shiftright("place", _ROW_BITS))
    sizes = placed.groupBy("part").count().orderBy("part").collect()
    starts = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    firsts = rows.sparkSession.createDataFrame([(r.part, start) for r, start in zip(sizes, starts, strict=False)], "part long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return placed.join(firsts, "part").select(*rows.columns, rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw `percent` of the documents that have at least least_words words, by likeness to the target texts.

    Returns every document's doc_id, n_features, weight and score, and the rank of those drawn (else null).
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    scored = materialize(weigh(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "weights")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    k = percent * scored.where(able).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if k == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = kth_key(scored.where(able), k)
    drawn = able & (_before(*last) | _is(*last))
    winners = ranked(scored.where(drawn).select(*columns))
    others = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank"))).unionByName(others)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of all documents against the benchmark texts, and the ranks of the twentieth that is drawn."""
    return resample(*(spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark")))

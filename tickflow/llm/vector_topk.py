"""Exact top-k inner-product search with vector-approximation files.

Every component of a vector is kept as the number of a cell in its block's grid, one byte each.  A scan of the cells
bounds each inner product from both sides.  The exact vectors of what may be among the best are then read in the order
of their bounds, until the k-th best score is certain: no bound that is left reaches it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.vector_arrays import exact_score, fitting, matrices, whole_vectors
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize, new_work_dir

TOP_K = 10
SCALE = 1024

#: Queries that are searched at once; the bound of what the driver holds.
QUERY_BLOCK = 2048

_CELLS = 256
_BLOCK_ROWS = 1024
_RESULT = "query_id long, rank int, vec_id long, score long"


def approximate(whole: DataFrame) -> DataFrame:
    """The approximation file: per block of vectors its ids, grid (least value and cell width by dimension) and cells."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, values in matrices(batch, _BLOCK_ROWS):
                least = values.min(axis=0)
                width = np.maximum(values.max(axis=0) / _CELLS - least / _CELLS, 1e-300)
                cells = np.minimum((values - least) / width, _CELLS - 1).astype(np.uint8)
                parts = [ids[rows], least, width, cells]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], ["ids", "least", "width", "cells"])

    return whole.mapInArrow(run, "ids binary, least binary, width binary, cells binary")


def _scan(cells: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """query_id and vec_id of what may be among a query's best k of each task's vectors, with bounds of the score."""
    sizes = np.abs(queries)

    def run(batches):
        query, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = high = np.zeros(0)
        limit = np.full(len(queries), -np.inf)  # the k-th best lower bound so far
        for batch in batches:
            for block in batch.to_pylist():
                own = np.frombuffer(block["ids"], "<i8")
                least, width = (np.frombuffer(block[name], "<f8") for name in ("least", "width"))
                if len(least) != queries.shape[1]:
                    continue
                with np.errstate(over="ignore", invalid="ignore"):
                    middle = (np.frombuffer(block["cells"], np.uint8).reshape(len(own), -1) + 0.5) * width + least
                    about = queries @ middle.T
                    slack = sizes @ (width * 0.5) * (1 + 1e-6) + 1e-9 * (sizes @ np.abs(middle).max(axis=0)) + 1e-6
                    upper, lower = about + slack[:, None], about - slack[:, None]
                upper[np.isnan(upper)], lower[np.isnan(lower)] = np.inf, -np.inf
                other = query_ids[:, None] != own
                if len(own) > k:
                    best = np.partition(np.where(other, lower, -np.inf), len(own) - k, axis=1)[:, len(own) - k]
                    limit = np.maximum(limit, best)
                row, column = np.nonzero(other & (upper >= limit[:, None]))
                query, ids = np.concatenate([query, row]), np.concatenate([ids, own[column]])
                low, high = np.concatenate([low, lower[row, column]]), np.concatenate([high, upper[row, column]])
                order = np.lexsort((-low, query))
                first = np.searchsorted(query[order], np.arange(len(queries) + 1))
                full = np.flatnonzero(np.diff(first) >= k)
                limit[full] = np.maximum(limit[full], low[order[first[full] + k - 1]])
                kept = high >= limit[query]
                query, ids, low, high = query[kept], ids[kept], low[kept], high[kept]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[query], ids, low, high)], ["query_id", "vec_id", "low", "high"])

    return cells.mapInArrow(run, "query_id long, vec_id long, low double, high double")


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _read_in_order(near: DataFrame, whole: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best k of the candidates, whose exact vectors are read from the highest bound down until they are certain."""
    place = {query: i for i, query in enumerate(query_ids.tolist())}

    def score(batches):
        for batch in batches:
            found = np.empty(batch.num_rows, np.int64)
            asked = [place[q] for q in batch.column(0).to_pylist()]
            for rows, values in matrices(batch, batch.num_rows):
                pairs = queries[[asked[i] for i in rows.tolist()]]
                with np.errstate(over="ignore", invalid="ignore"):
                    sure = np.abs(pairs).max(axis=1) * np.abs(values).max(axis=1) * values.shape[1] < 2.0**53
                    found[rows] = np.where(sure, np.einsum("ij,ij->i", pairs, values), 0).astype(np.int64)
                for i in np.flatnonzero(~sure).tolist():
                    found[rows[i]] = exact_score(pairs[i], values[i])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("high"), "vec_id")
    left = materialize(near.withColumn("place", F.row_number().over(order)), "bounded-vectors")
    done, first, last = None, 0, 2 * k
    while True:
        turn = left.where((F.col("place") > first) & (F.col("place") <= last))
        read = turn.select("query_id", "vec_id").join(whole, "vec_id").select("query_id", "vec_id", "v")
        scored = read.mapInArrow(score, "query_id long, vec_id long, score long")
        done = materialize(_best(scored if done is None else scored.unionByName(done), k), "best-so-far")
        limits = done.where(F.col("rank") == k).select("query_id", F.col("score").alias("limit"))
        open_ones = left.where(F.col("place") > last).join(limits, "query_id", "left").where("limit is null or high >= limit")
        if open_ones.isEmpty():
            return done
        left, done = materialize(open_ones.drop("limit"), "bounded-vectors"), done.drop("rank")
        first, last = last, 4 * last


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k vectors with the greatest inner products for every query, ties to the smaller vec_id.

    Both tables have vec_id and embedding, and vec_id is unique; a query never finds the row with its own id, and only vectors of
    its own length.  Returns query_id, rank (from 1), vec_id and score.  Left out are null and empty vectors and
    those with a null or non-finite component.  A score beyond 64 bits in the result stops the job.  Queries are
    searched in groups of bounded size; each group's result is stored before the next.
    """
    spark = vectors.sparkSession
    whole = materialize(whole_vectors(vectors, SCALE), "whole-vectors")
    asked = materialize(whole_vectors(queries, SCALE).withColumn("size", F.size("v")), "query-vectors")
    cells = materialize(approximate(whole), "vector-cells")
    out, turn = new_work_dir(spark, "nearest-vectors"), 0
    spark.createDataFrame([], _RESULT).write.parquet(f"{out}/turn=0")
    for r in asked.groupBy("size").count().collect():
        groups = math.ceil(r["count"] / QUERY_BLOCK)
        for i in range(groups):
            group = {q.vec_id: q.v for q in asked.where((F.col("size") == r["size"]) & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == i)).collect()}
            if group:
                turn += 1
                ids, matrix = np.array([*group], np.int64), np.array([*group.values()])
                near = _scan(cells, ids, matrix, k)
                best = _read_in_order(near, whole, ids, matrix, k)
                best.select("query_id", "rank", "vec_id", fitting("score").alias("score")).write.parquet(f"{out}/turn={turn}")
    return spark.read.schema(_RESULT).parquet(f"{out}/turn=*")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best matches among all embeddings for every hundredth id."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))

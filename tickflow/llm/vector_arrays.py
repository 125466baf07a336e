"""Embedding vectors as whole numbers, and their exact inner products.

A component x counts as floor(scale * x).  The products are held as doubles, which are exact for all floats; scores that doubles
cannot hold exactly are computed with integers of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The least and greatest number of 64 bits: no score, and any score beyond 64 bits.
NONE, MOST = -(1 << 63), (1 << 63) - 1

_EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, scale: int, *columns: str) -> DataFrame:
    """vec_id, the given whole-number columns and v.

    Left out are rows with a null among these, and vectors that are null or empty or hold a null or non-finite component.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < math.inf))
    whole = lambda x: F.when(F.abs(x) < _EXACT, F.floor(F.when(F.abs(x) < _EXACT, x).otherwise(0)).cast("double")).otherwise(x)
    return vectors.dropna(subset=["vec_id", *columns]).where("size(embedding) > 0").where(sound).select(
        *[F.col(name).cast("long").alias(name) for name in ("vec_id", *columns)],
        F.transform("embedding", lambda x: whole(x.cast("double") * scale)).alias("v"),
    )


def matrices(batch: pa.RecordBatch, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """At most `rows` consecutive rows of equal vector length at a time: their numbers and a matrix."""
    column = batch.column(batch.schema.get_field_index("v"))
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        for i in range(0, len(same), rows):
            part = same[i : i + rows]
            yield part, flat[starts[part][:, None] + np.arange(size)]


def exact_score(a: np.ndarray, b: np.ndarray) -> int:
    """The inner product of two vectors, or the nearest 64-bit number."""
    exact = sum(int(x) * int(y) for x, y in zip(a.tolist(), b.tolist(), strict=True))
    return min(max(exact, NONE + 1), MOST)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of a with all rows of b, those beyond 64 bits as the nearest 64-bit number."""
    with np.errstate(over="ignore", invalid="ignore"):
        sure = np.abs(a).max(axis=1)[:, None] * np.abs(b).max(axis=1) * a.shape[1] < _EXACT
        if sure.all():
            return (a @ b.T).astype(np.int64)
        out = np.where(sure, a @ b.T, 0).astype(np.int64)
    for i, j in np.argwhere(~sure).tolist():
        out[i, j] = exact_score(a[i], b[j])
    return out


def fitting(score: str) -> Column:
    """The score, or an error where it lies beyond 64 bits."""
    fits = (F.col(score) > NONE + 1) & (F.col(score) < MOST)
    return F.when(fits, F.col(score)).otherwise(F.raise_error(F.lit("a score does not fit 64 bits")))

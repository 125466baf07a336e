"""Ridge regression from normal equations that tasks sum up over their rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 8


def fit(rows: DataFrame, design: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], penalty: float = 1e-3) -> np.ndarray | None:
    """Weights W minimising |X W - Y|^2 + penalty * n * |W|^2.

    design turns a batch of rows into X (rows by features) and Y (rows by targets).  Each of a
    few partitions sends only its X'X and X'Y, so what reaches the driver has a fixed size.  None
    without rows.
    """

    def run(batches):
        left = right = None
        count = 0
        for batch in batches:
            if batch.num_rows:
                x, y = design(batch)
                left = x.T @ x if left is None else left + x.T @ x
                right = x.T @ y if right is None else right + x.T @ y
                count += batch.num_rows
        if count:
            yield pa.RecordBatch.from_pydict({"n": [count], "xx": [left.astype("<f8").tobytes()], "xy": [right.astype("<f8").tobytes()]})

    sums = rows.repartition(PARTS).mapInArrow(run, "n long, xx binary, xy binary").collect()
    if not sums:
        return None
    left = sum(np.frombuffer(r.xx, "<f8") for r in sums)
    size = int(round(len(left) ** 0.5))
    right = sum(np.frombuffer(r.xy, "<f8") for r in sums).reshape(size, -1)
    n = sum(r.n for r in sums)
    return np.linalg.solve(left.reshape(size, size) + penalty * n * np.eye(size), right)

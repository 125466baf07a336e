"""Land a table as several Parquet files in order, as a producer would."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_by(table: pa.Table, column: str, parts: int) -> list[pa.Table]:
    """Cut a table into `parts` pieces by ranges of `column`, in order."""
    values = sorted(set(v for v in table.column(column).to_pylist() if v is not None))
    bounds = [values[min(len(values) - 1, (len(values) * k) // parts)] for k in range(1, parts)]
    pieces, lo = [], None
    for hi in bounds + [None]:
        mask = pa.array([True] * table.num_rows)
        col = table.column(column)
        if lo is not None:
            mask = pc.and_(mask, pc.greater_equal(col, lo))
        if hi is not None:
            mask = pc.and_(mask, pc.less(col, hi))
        pieces.append(table.filter(mask))
        lo = hi
    return pieces


def land(folder: str, pieces: list[pa.Table], start_index: int = 0) -> None:
    """Write pieces as numbered files with strictly increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces, start_index):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

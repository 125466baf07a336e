"""Text quality scores from document statistics.

Random Fourier features of a few statistics per document approximate a Gaussian kernel; ridge
regression on them is fitted from sums over partitions, and isotonic regression on
held-back labelled documents turns its output into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import ridge
from tickflow.llm.language import fold
from tickflow.llm.text_arrays import LOWER, SPACED_WORD, SpanHasher, find_words, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

FEATURES = 200
WIDTH = 4.0
LABELLED_TEXTS = 40_000
CALIBRATION_SHARE = 0.25

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?"])
_LINE = np.ones(256, bool)
_LINE[[10, 13]] = False
_KINDS = [_UPPER, _LETTER, _DIGIT, _STOP, ~(SPACED_WORD & (_LETTER | _DIGIT | _STOP)) & SPACED_WORD, ~_LINE]

N_STATISTICS = len(_KINDS) + 7


def _repeated_share(words, hashes) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the share of spans that repeat an earlier span of the row, and the greatest share of one span."""
    counts = np.diff(words.offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, row))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(row[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    first = np.flatnonzero(fresh)
    distinct = np.bincount(row[order][first], minlength=len(counts))
    most = np.zeros(len(counts))
    np.maximum.at(most, row[order][first], np.diff(np.append(first, len(order))))
    some = np.maximum(counts, 1)
    return 1 - np.where(counts > 0, distinct / some, 1.0), most / some


def statistics(column: pa.Array) -> np.ndarray:
    """Statistics of each text: lengths, shares of kinds of characters, and repetition of words and lines."""
    out = np.zeros((len(column), N_STATISTICS))
    for piece in text_slices(column):
        rows = slice(piece.first_row, piece.first_row + piece.rows)
        size = np.maximum(piece.lengths, 1)
        for i, kind in enumerate(_KINDS):
            out[rows, i] = np.diff(np.append(0, np.cumsum(kind[piece.data]))[piece.offsets]) / size
        hasher = SpanHasher(LOWER[piece.data])
        words = find_words(piece.data, piece.offsets, SPACED_WORD)
        lines = find_words(piece.data, piece.offsets, _LINE)
        n_words = np.diff(words.offsets)
        k = len(_KINDS)
        out[rows, k] = np.log1p(piece.lengths)
        out[rows, k + 1] = np.log1p(n_words)
        out[rows, k + 2] = np.minimum(piece.lengths / np.maximum(n_words, 1), 50) / 10
        out[rows, k + 3], out[rows, k + 4] = _repeated_share(words, hasher.spans(words.starts, words.ends))
        out[rows, k + 5], out[rows, k + 6] = _repeated_share(lines, hasher.spans(lines.starts, lines.ends))
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            values = statistics(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def isotonic(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that fits labels best in squares: mean value and level of each pooled block.

    Equal values are pooled first, so the order of the rows does not matter.
    """
    distinct, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    blocks: list[list[float]] = []
    for x, y, n in zip((distinct * counts).tolist(), np.bincount(place, labels, len(distinct)).tolist(), counts.tolist(), strict=True):
        blocks.append([x, y, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    points = np.array(blocks)
    return points[:, 0] / points[:, 2], points[:, 1] / points[:, 2]


class QualityModel:
    """Random Fourier features, ridge weights and the calibration curve."""

    def __init__(self, mean, scale, features: int = FEATURES, width: float = WIDTH, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.frequencies = draw.normal(size=(N_STATISTICS, features)) / width
        self.phases = draw.uniform(0, 2 * np.pi, features)
        self.weights = None
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(values), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return (self.features(values) @ self.weights)[:, 0]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality; the raw score breaks ties inside a level of the curve."""
        raw = self.raw(values)
        return np.clip(0.999 * np.interp(raw, *self.curve) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def fit_quality(described: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS) -> QualityModel | None:
    """Learn from described documents (doc_id, statistics) and labels (doc_id, quality 0 or 1).

    At most about `labelled_texts` labelled rows are used, drawn by a hash of doc_id; a quarter of them
    calibrates.  Null labels are left out.  None without labelled documents.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    count = labels.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = min(1.0, labelled_texts / max(count, 1))
    rows = described.join(labels.withColumn("draw", draw / share).where("draw <= 1"), "doc_id")
    rows = materialize(rows.select("statistics", "quality", "draw"), "quality-sample")
    picked = [F.element_at("statistics", i + 1) for i in range(N_STATISTICS)]
    moments = rows.agg(*[F.avg(x) for x in picked], *[F.stddev_pop(x) for x in picked]).first()
    if moments[0] is None:
        return None
    values = np.array(moments, np.float64)
    model = QualityModel(values[:N_STATISTICS], np.maximum(values[N_STATISTICS:], 1e-3))
    fitted = rows.where(F.col("draw") > CALIBRATION_SHARE)
    held = rows.where(F.col("draw") <= CALIBRATION_SHARE)
    design = lambda batch: (model.features(_matrix(batch.column("statistics"))), batch.column("quality").to_numpy()[:, None])
    model.weights = ridge.fit(fitted, design, penalty=1e-5)
    if model.weights is None:
        model.weights = ridge.fit(rows, design, penalty=1e-5)
    known = held.collect()
    if len(known) >= 20:
        model.curve = isotonic(model.raw(np.array([r.statistics for r in known])), np.array([r.quality for r in known]))
    return model


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every described document; 0.5 for all without a model."""

    def run(batches):
        for batch in batches:
            values = _matrix(batch.column("statistics"))
            score = np.full(len(values), 0.5) if model is None else model.score(values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return described.mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels of two of three folds; held_out marks the third."""
    docs, labels = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "labels"))
    described = materialize(with_statistics(docs), "text-statistics")
    model = fit_quality(described, labels.where(fold(3) != 1))
    scored = score_quality(described, model)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

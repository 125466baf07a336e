"""Language identification with a string kernel.

Two texts are as similar as the sets of their byte n-grams (n = 1, 2, 3 blended) overlap.
A few labelled texts of every language serve as Nystroem landmarks; a text's features are its
kernel values with them, which one matrix product gives for a whole batch, and a
one-versus-rest ridge regression on the features scores each language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import ridge
from tickflow.llm.text_arrays import LOWER, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

LANDMARKS = 24
TRAINING_TEXTS = 1500
UNKNOWN = "und"

_ROWS_AT_ONCE = 256

#: Lower-case letters and bytes beyond ASCII stand for themselves, everything else for one separator.
_LETTERS = np.where((np.arange(256) >= 0x80) | np.isin(LOWER, np.arange(ord("a"), ord("z") + 1)), LOWER, 0x20).astype(np.uint8)


def _grams(piece) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 1-, 2- and 3-grams of a slice's texts and the row of each."""
    data = _LETTERS[piece.data].astype(np.int32)
    row = np.repeat(np.arange(piece.rows), piece.lengths)
    codes, rows, gram = [data], [row], data
    for _ in range(2):
        gram = gram[:-1] * 256 + data[len(data) - len(gram) + 1 :]
        whole = row[: len(gram)] == row[len(row) - len(gram) :]
        codes.append(gram[whole])
        rows.append(row[: len(gram)][whole])
    return np.concatenate(codes), np.concatenate(rows)


class Kernel:
    """The normalised presence kernel with a fixed set of landmark texts."""

    def __init__(self, texts: list[str]):
        grams = [np.unique(_grams(piece)[0]) for text in texts for piece in text_slices(pa.array([text], pa.string()))]
        self.vocabulary = np.unique(np.concatenate(grams))
        landmarks = np.zeros((len(self.vocabulary), len(grams)), np.float32)
        for i, own in enumerate(grams):
            landmarks[np.searchsorted(self.vocabulary, own), i] = 1 / np.sqrt(len(own))
        values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
        keep = values > 1e-4 * values[-1]
        self.projection = landmarks @ (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
        self._place = None

    def __getstate__(self):
        return self.__dict__ | {"_place": None}

    def features(self, column: pa.Array) -> np.ndarray:
        """Nystroem features of each text, with a constant last."""
        if self._place is None:
            self._place = np.full(1 << 24, -1, np.int32)
            self._place[self.vocabulary] = np.arange(len(self.vocabulary))
        out = np.ones((len(column), self.projection.shape[1] + 1))
        for piece in text_slices(column, 1 << 20):
            codes, rows = _grams(piece)
            place = self._place[codes]
            known = place >= 0
            place, rows = place[known], rows[known]
            order = np.argsort(rows, kind="stable")
            place, rows = place[order], rows[order]
            for lo in range(0, piece.rows, _ROWS_AT_ONCE):
                hi = min(lo + _ROWS_AT_ONCE, piece.rows)
                a, b = np.searchsorted(rows, [lo, hi])
                present = np.zeros((hi - lo, len(self.vocabulary)), np.float32)
                present[rows[a:b] - lo, place[a:b]] = 1
                size = np.sqrt(np.maximum(present.sum(axis=1), 1))
                out[piece.first_row + lo : piece.first_row + hi, :-1] = (present @ self.projection) / size[:, None]
        return out


def _share(wanted: int, counts: dict[str, int]) -> Column:
    """Per language, the share of its texts that gives about `wanted` of them."""
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, wanted / count))).otherwise(share)
    return share


def fit_languages(labelled: DataFrame, landmarks: int = LANDMARKS, training_texts: int = TRAINING_TEXTS):
    """Learn from rows with doc_id, text and lang; rows without text or lang are left out.

    About `landmarks` texts of every language become landmarks and about `training_texts`
    train the regression; both are drawn by a hash of doc_id, so a rerun draws the same.
    Returns (kernel, weights, languages), or None without labelled rows.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    if not counts:
        return None
    languages = list(counts)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = materialize(labelled.withColumn("draw", draw).where(F.col("draw") <= _share(training_texts, counts)), "language-sample")
    chosen = sample.where(F.col("draw") <= _share(landmarks, counts)).orderBy("draw", "doc_id").select("text").collect()
    if not chosen:
        chosen = sample.orderBy("draw", "doc_id").select("text").limit(landmarks).collect()
    texts = [r.text for r in chosen if r.text]
    if not texts:
        return None
    kernel = Kernel(texts)
    places = {lang: i for i, lang in enumerate(languages)}

    def design(batch):
        target = np.full((batch.num_rows, len(languages)), -1.0)
        target[np.arange(batch.num_rows), [places[x] for x in batch.column("lang").to_pylist()]] = 1.0
        return kernel.features(batch.column("text")), target

    return kernel, ridge.fit(sample, design, penalty=1e-4), languages


def _has_letters(column: pa.Array) -> np.ndarray:
    found = np.zeros(len(column), bool)
    for piece in text_slices(column):
        ascii_letter = (_LETTERS[piece.data] != 0x20) & (piece.data < 0x80)
        found[piece.first_row : piece.first_row + piece.rows] = np.diff(np.append(0, np.cumsum(ascii_letter))[piece.offsets]) > 0
    for i in np.flatnonzero(~found).tolist():
        found[i] = any(c.isalpha() for c in column[i].as_py() or "")
    return found


def identify(docs: DataFrame, model) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (0 to 1, the winner's margin scale).

    lang_pred is 'und' with score 0 for a text that is null or has no letter, and for all texts without a model.
    """

    def run(batches):
        kernel, weights, languages = model or (None, None, None)
        names = None if languages is None else np.array([*languages, UNKNOWN], object)
        for batch in batches:
            text = batch.column("text")
            if names is None:
                lang, score = [UNKNOWN] * len(text), np.zeros(len(text))
            else:
                margins = kernel.features(text) @ weights
                known = _has_letters(text)
                lang = names[np.where(known, margins.argmax(axis=1), len(languages))]
                score = np.where(known, np.clip((1 + margins.max(axis=1)) / 2, 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def fold(parts: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three of four folds; held_out marks the fourth."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = fit_languages(docs.where(fold(4) != 2))
    return identify(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")

"""Removal of repeated passages by content-defined chunking.

A gear rolling hash over the last few bytes decides where a text is cut, so equal passages are cut
alike wherever they stand, and an insertion shifts no later cut.  From every cut on, the chunks that together make up a
passage are compared by one digest; the passage's first occurrence in the corpus stays, and later ones go.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.llm.text_arrays import SpanHasher, byte_codes, text_slices
from tickflow.sources.tables import table_path

MIN_CHUNK = 8
MAX_CHUNK = 512
MIN_PASSAGE = 120
LONGEST_WORD = 64

_GEAR = (byte_codes(7) >> np.uint64(56)).astype(np.uint8)
_CUT_BITS = 4


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of the chunks of all texts of a slice.

    The gear hash doubles with every further byte, so its 8 bits see the last 8 bytes.  A cut follows a byte
    where the top bits are zero, unless another such byte came fewer than MIN_CHUNK bytes before;
    chunks above MAX_CHUNK are split evenly from their start.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64)
    gear = _GEAR[data]
    for shift in (1, 2, 4):
        older = gear[:-shift] << np.uint8(shift)
        gear[shift:] += older
    marks = np.flatnonzero((gear >> np.uint8(8 - _CUT_BITS)) == 0) + 1
    marks = marks[np.diff(marks, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    begin = offsets[np.searchsorted(offsets, marks, side="left") - 1]
    ends = np.union1d(marks[marks - begin >= MIN_CHUNK], offsets[1:])
    ends = ends[ends > 0]
    sizes = np.diff(ends, prepend=0)
    extra = (sizes - 1) // MAX_CHUNK
    if extra.any():
        long = np.flatnonzero(extra)
        starts = np.repeat(ends[long] - sizes[long], extra[long])
        nth = np.arange(len(starts)) - np.repeat(np.cumsum(extra[long]) - extra[long], extra[long]) + 1
        ends = np.union1d(ends, starts + nth * MAX_CHUNK)
    return ends


def _passages(docs: DataFrame, min_passage: int) -> DataFrame:
    """The fewest chunks with min_passage bytes from every chunk on, and up to every chunk: digest, doc_id, start, length, and
    whether an earlier passage of the same slice is equal."""

    def run(batches):
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                ends = chunk_ends(piece.data, piece.offsets)
                starts = np.append(0, ends[:-1])[: len(ends)]
                row = np.searchsorted(piece.offsets, starts, side="right") - 1
                chunk = np.arange(len(ends))
                last = np.searchsorted(ends, starts + min_passage)
                first = np.searchsorted(starts, ends - min_passage, side="right") - 1
                onward = last < np.searchsorted(ends, piece.offsets[row + 1], side="right")
                back = (ends - min_passage >= piece.offsets[row]) & (last[first] != chunk)
                first, last = np.append(chunk[onward], first[back]), np.append(last[onward], chunk[back])
                starts, row, ends = starts[first], row[first], ends[last]
                digest = SpanHasher(piece.data).spans(starts, ends).view(np.int64)
                ids = batch.column("doc_id").to_numpy()[piece.first_row + row]
                place = starts - piece.offsets[row]
                order = np.lexsort((place, ids, digest))
                fresh = np.flatnonzero(np.append(True, np.diff(digest[order]) != 0)[: len(order)])
                equal = order[np.repeat(fresh, np.diff(np.append(fresh, len(order))))]
                again = np.zeros(len(order), bool)
                again[order] = (ids[order] != ids[equal]) | (place[order] != place[equal])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest), pa.array(ids), pa.array(place.astype(np.int32)), pa.array((ends - starts).astype(np.int32)), pa.array(again)],
                    ["digest", "doc_id", "start", "length", "again"],
                )

    return docs.mapInArrow(run, "digest long, doc_id long, start int, length int, again boolean")


def repeated_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Per document, its passages that also stand earlier in the corpus: doc_id and passages (start, length), overlaps included.

    Copies inside a slice are settled where they are read, so a passage that very many documents share
    reaches the comparison by digest once per slice only.
    """
    passages = _passages(docs, min_passage)
    order = Window.partitionBy("digest").orderBy("doc_id", "start")
    later = passages.where("not again").withColumn("nth", F.rank().over(order)).where("nth > 1")
    found = later.select("doc_id", "start", "length").unionAll(passages.where("again").select("doc_id", "start", "length"))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("passages"))


def _narrowed(data: bytes, a: int, b: int) -> tuple[int, int]:
    """The span without the parts of words at its ends; where no word ends near by, without parts of characters."""
    starts = (i for i in range(a, min(a + LONGEST_WORD, b)) if i == 0 or data[i - 1] <= 0x20)
    ends = (i for i in range(b, max(b - LONGEST_WORD, a), -1) if i == len(data) or data[i] <= 0x20)
    start, end = next(starts, None), next(ends, None)
    if start is None:
        start = next((i for i in range(a, b) if data[i] & 0xC0 != 0x80), b)
    if end is None:
        end = next((i for i in range(b, a, -1) if data[i] & 0xC0 != 0x80), a)
    return start, end


def joined_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """The bytes that the passages cover, as spans narrowed to whole words or characters."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(starts + lengths[order])
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    begin, end = starts[np.append(0, breaks)], ends[np.append(breaks, len(ends)) - 1]
    runs = [_narrowed(data, a, b) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
    return [(a, b) for a, b in runs if a < b]


def remove_repeats(docs: DataFrame, min_passage: int = MIN_PASSAGE, carried: Sequence[str] = ()) -> DataFrame:
    """Every document without the passages that already stand earlier in the corpus (by doc_id, then place).

    docs has doc_id (unique) and text.  Returns doc_id, text, n_bytes (before), n_removed and spans, the removed
    (start, stop) in bytes of the old text.  Each of them consists of strings of at least min_passage bytes that stood
    earlier as a whole.  Later exact copies of a document lose all their text; null texts stay null and empty texts empty.
    Rows without a doc_id are left out; a row that the table holds twice is one document and stays twice.
    The columns named in carried come along in a struct of that name.
    """
    carry = F.struct(*[F.col(f"`{name}`") for name in carried or ["doc_id"]]).alias("carried")
    whole = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", carry)
    docs = whole.select("doc_id", "text")

    def run(batches):
        for batch in batches:
            texts, removed, sizes = [], [], []
            for text, passages in zip(batch.column("text"), batch.column("passages"), strict=True):
                body = text.cast(pa.binary()).as_py()
                spans = []
                if body and passages.is_valid:
                    own = passages.values
                    spans = joined_spans(body, own.field("start").to_numpy().astype(np.int64), own.field("length").to_numpy().astype(np.int64))
                sizes.append(len(body or b""))
                removed.append([{"start": a, "stop": b} for a, b in spans])
                if spans:
                    borders = [0, *(x for span in spans for x in span), len(body)]
                    body = b"".join(body[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
                texts.append(body)
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, span), batch.column("carried")],
                ["doc_id", "text", "n_bytes", "spans", "carried"],
            )

    schema = StructType.fromDDL("doc_id long, text string, n_bytes long, spans array<struct<start:long,stop:long>>").add(whole.schema["carried"])
    cut = whole.join(repeated_passages(docs, min_passage), "doc_id", "left").select("doc_id", "text", "passages", "carried").mapInArrow(run, schema)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", "text", "n_bytes", removed.alias("n_removed"), "spans", *["carried"] * bool(carried))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with repeated passages removed."""
    return remove_repeats(spark.read.parquet(table_path(base_dir, "documents")))

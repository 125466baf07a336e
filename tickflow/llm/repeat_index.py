"""Long byte strings that occur more than once, found by run-length Burrows-Wheeler indexes.

Every window of `length` bytes is routed by its anchor, the shorter string inside it with the least
hash, so equal windows meet under one anchor.  Neighbouring windows with one anchor travel as one fragment.
Fragments whose anchor stands nowhere else hold nothing repeated and go no further, equal fragments are repeated as
a whole, and the different fragments of an anchor are indexed together: their transform is cut into runs,
match lengths are sampled at the run ends, and one pass over the text turns the samples into the longest
match of every position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.text_arrays import SpanHasher, signed, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

LENGTH = 400
INDEX_BYTES = 1 << 20
CROWDED_BYTES = 1 << 18
KEY_ROWS = 1 << 10


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of `width` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def fragments(data: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share the `core` bytes with the least hash.

    Returns the anchor (that hash), start and end of each run's text, and whether its anchor stands
    there more than once, as it must where the run repeats a window of its own.
    """
    hashes, width = SpanHasher(data).windows(core), length - core + 1
    least = _sliding_least(hashes, width)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    lasts = np.append(starts[1:], len(least)) - 1
    windows, anchors = np.lib.stride_tricks.sliding_window_view(hashes, width), least[starts]
    first = starts + (windows[starts] == anchors[:, None]).argmax(axis=1)
    last = lasts + width - 1 - (windows[lasts] == anchors[:, None])[:, ::-1].argmax(axis=1)
    return anchors, starts, lasts + length, first != last


def _all_fragments(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for piece in text_slices(batch.column("text")):
                digests = SpanHasher(piece.data, seed=1)
                found = []
                for row in np.flatnonzero(piece.lengths >= length).tolist():
                    begin = int(piece.offsets[row])
                    anchor, start, end, echo = fragments(piece.data[begin : piece.offsets[row + 1]], length, length // 2)
                    found.append((anchor, digests.spans(start + begin, end + begin), np.full(len(start), ids[piece.first_row + row]), start, end, echo))
                if found:
                    anchor, digest, doc, start, end, echo = (np.concatenate(x) for x in zip(*found, strict=True))
                    columns = [signed(anchor), signed(digest), doc, start.astype(np.int32), end.astype(np.int32), echo]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "digest", "doc_id", "start", "stop", "echo"])

    return docs.mapInArrow(run, "anchor long, digest long, doc_id long, start int, stop int, echo boolean")


class RunLengthIndex:
    """The Burrows-Wheeler transform of some texts as runs, with match lengths sampled at the run ends.

    Texts are set apart by symbols of their own, so no match crosses two of them.  A suffix and
    its neighbour in the sorted order that follow the same symbol match one byte longer from
    there, so only neighbours at a border between two runs need their match measured.
    """

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + len(texts)
        symbols[self.starts + sizes] = np.arange(len(texts))
        self.size = len(symbols)
        order = self._sort(symbols)
        before = symbols[order - 1]
        self.run_starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        self.run_symbols = before[self.run_starts]
        upper, lower = order[self.run_starts[1:] - 1], order[self.run_starts[1:]]
        match = self._match(upper, lower)
        self.samples = np.zeros(self.size, np.int64)
        np.maximum.at(self.samples, upper, match)
        np.maximum.at(self.samples, lower, match)

    def _sort(self, symbols: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; ranks[i] orders the first 2**i symbols of every suffix."""
        rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        self.ranks, step = [rank.astype(np.int32)], 1
        while True:
            key = rank * (self.size + 1)
            key[: self.size - step] += rank[step:] + 1
            order = np.argsort(key)
            fresh = np.append(False, np.diff(key[order]) != 0)
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(fresh)
            if rank[order[-1]] == self.size - 1:
                return order
            self.ranks.append(rank.astype(np.int32))
            step *= 2

    def _match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and b."""
        match = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            x, y = a + match, b + match
            inside = np.maximum(x, y) < self.size
            same = np.zeros(len(a), bool)
            same[inside] = self.ranks[level][x[inside]] == self.ranks[level][y[inside]]
            match[same] += 1 << level
        return match

    def longest_matches(self) -> np.ndarray:
        """For every position, the length of the longest string from there that also starts elsewhere."""
        place = np.arange(self.size)
        return np.maximum.accumulate(self.samples + place) - place


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per text, the merged spans covered by strings of `length` bytes that start more than once in the texts."""
    if not texts:
        return []
    index = RunLengthIndex(texts)
    hits = np.flatnonzero(index.longest_matches() >= length)
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    if len(hits):
        first = np.flatnonzero(np.append(True, np.diff(hits) > 1))
        last = np.append(first[1:], len(hits)) - 1
        owner = np.searchsorted(index.starts, hits[first], side="right") - 1
        base = index.starts[owner]
        for i, a, b in zip(owner.tolist(), (hits[first] - base).tolist(), (hits[last] - base + length).tolist(), strict=True):
            found[i].append((a, b))
    return found


def _having_key(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows that have one of the keys; n of a key is its number of rows.

    A key of more than KEY_ROWS rows is dealt out in parts of about that size, so no task gets all rows of a common string.
    """
    keys = keys.withColumn("parts", F.expr(f"int(n div {KEY_ROWS}) + 1"))
    common = F.broadcast(keys.where("parts > 1").select(*on, "parts"))
    part = F.expr("pmod(hash(doc_id, start), coalesce(parts, 1))")
    dealt = rows.join(common, on, "left").withColumn("part", part).drop("parts")
    every = keys.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("n", "parts")
    return dealt.join(every, [*on, "part"]).drop("part")


def _with_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts that hold wanted fragments, each with the list of them."""
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("wanted"))
    return docs.join(per_doc, "doc_id").select("doc_id", "text", "wanted")


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted fragments."""

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                found = []
                for row in batch.slice(lo, 256).to_pylist():
                    text = row["text"].encode()
                    found += [(f["anchor"], row["doc_id"], f["start"], text[f["start"] : f["stop"]]) for f in row["wanted"]]
                columns = zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns], ["anchor", "doc_id", "start", "body"])

    return _with_wanted(docs, wanted).mapInArrow(run, "anchor long, doc_id long, start int, body binary")


def _finer_fragments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The wanted fragments cut anew by anchors nearly as long as the windows, so that most pieces of near copies are equal."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                data = np.frombuffer(one["text"].encode(), np.uint8)
                digests = SpanHasher(data, seed=1)
                for f in one["wanted"]:
                    body = data[f["start"] : f["stop"]]
                    if len(body) >= length:
                        anchor, start, end, echo = fragments(body, length, length - max(1, length // 10))
                        start, end = start + f["start"], end + f["start"]
                        columns = [signed(anchor), signed(digests.spans(start, end)), np.full(len(start), one["doc_id"]), start.astype(np.int32), end.astype(np.int32), echo]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "digest", "doc_id", "start", "stop", "echo"])

    return _with_wanted(docs, wanted).mapInArrow(run, "anchor long, digest long, doc_id long, start int, stop int, echo boolean")


def _common_windows(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Windows that occur more than once in the wanted fragments, counted by digest.

    The count combines before its shuffle, so an anchor may have any number of fragments.
    """

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                digests = SpanHasher(np.frombuffer(one["text"].encode(), np.uint8), seed=1).windows(length)
                for f in one["wanted"]:
                    place = np.arange(f["start"], min(f["stop"] - length + 1, len(digests)), dtype=np.int32)
                    columns = [np.full(len(place), f["anchor"]), signed(digests[place]), np.full(len(place), one["doc_id"]), place]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "digest", "doc_id", "start"])

    windows = materialize(_with_wanted(docs, wanted).mapInArrow(run, "anchor long, digest long, doc_id long, start int"), "crowded-windows")
    again = windows.groupBy("anchor", "digest").agg(F.count("*").alias("n")).where("n > 1")
    return _having_key(windows, again, ["anchor", "digest"]).select("doc_id", "start", (F.col("start") + length).alias("stop"))


def _indexed_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans inside the fragments, those of one anchor always indexed together."""

    def settle(held):
        doc, start, stop = [], [], []
        for (_, d, s, _), spans in zip(held, repeated_spans([x[3] for x in held], length), strict=True):
            for a, b in spans:
                doc.append(d), start.append(s + a), stop.append(s + b)
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], ["doc_id", "start", "stop"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "doc_id", "start", "body")), strict=True):
                if size >= INDEX_BYTES and row[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield settle(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start int, stop int")


def repeated_parts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (doc_id, start, stop in bytes) whose strings of `length` bytes also start anywhere else.

    Spans of a document may overlap; together they cover exactly the repeated bytes.  An anchor whose different
    fragments exceed CROWDED_BYTES gets no index, which one task would have to hold: its fragments are cut finer, and
    where that is not enough, their windows are counted.
    """
    return _settled(docs, _all_fragments(docs, length), length, finer=True)


def _settled(docs: DataFrame, found: DataFrame, length: int, finer: bool) -> DataFrame:
    """Repeated spans of the found fragments; finer tells whether crowded ones can still be cut finer."""
    mixed = (F.min("digest") != F.max("digest")) | F.max("echo")
    again = found.groupBy("anchor").agg(F.count("*").alias("n"), mixed.alias("mixed")).where("n > 1 or mixed")
    shared = materialize(_having_key(found.drop("echo"), materialize(again, "shared-anchors"), ["anchor"]), "shared-fragments")
    place = F.struct("doc_id", "start", "stop")
    kinds = materialize(shared.groupBy("anchor", "digest", "mixed").agg(F.count("*").alias("n"), F.min(place).alias("one")), "fragment-kinds")
    copies = _having_key(shared, kinds.where("n > 1").select("anchor", "digest", "n"), ["anchor", "digest"]).select("doc_id", "start", "stop")
    wanted = kinds.where("mixed").select("anchor", "one.*")
    sizes = wanted.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("size"))
    crowds = F.broadcast(sizes.where(F.col("size") > CROWDED_BYTES).select("anchor"))
    indexed = _indexed_spans(_cut_out(docs, wanted.join(crowds, "anchor", "left_anti")), length)
    crowded = wanted.join(crowds, "anchor", "left_semi")
    if finer:
        rest = _settled(docs, materialize(_finer_fragments(docs, crowded, length), "finer-fragments"), length, finer=False)
    else:
        rest = _common_windows(docs, crowded, length)
    return copies.unionAll(indexed).unionAll(rest)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that a string of `length` bytes covers which also starts elsewhere.

    docs has doc_id (unique) and text; a null text is empty.  All occurrences go, those inside one document
    included, and strings are judged on the texts as given.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the remaining bytes; a cut can fall inside a character.  Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    spans = repeated_parts(docs.where(F.octet_length("text") >= length), length)
    per_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def run(batches):
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                body = text.cast(pa.binary()).as_py() or b""
                gone = []
                if spans.is_valid:
                    start, stop = (spans.values.field(name).to_numpy() for name in ("start", "stop"))
                    order = np.argsort(start)
                    start, reach = start[order], np.maximum.accumulate(stop[order])
                    first = np.append(True, start[1:] > reach[:-1])
                    gone = list(zip(start[first].tolist(), reach[np.append(first[1:], True)].tolist(), strict=True))
                borders = [0, *(x for span in gone for x in span), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                sizes.append(len(body)), removed.append(len(body) - len(kept[-1])), runs.append(len(gone))
            columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.join(per_doc, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(run, schema)


def documents_without_long_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without repeated 400-byte strings, what is left as a digest."""
    kept = remove_repeated_strings(spark.read.parquet(table_path(base_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

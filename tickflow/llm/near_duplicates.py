"""Near-duplicate documents by circulant MinHash.

One random permutation scatters the word shingles of a document over a circle and a second one, read from
each shingle's place onwards, gives it a value for every signature coordinate: coordinate k uses the
second permutation shifted by k.  Documents that agree on all coordinates of a band are compared on their
full shingle sets, and the confirmed links are joined to groups.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.components import components
from tickflow.llm.text_arrays import LOWER, SPACED_WORD, SpanHasher, find_words, mix, signed, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 80
MISSED = 2e-5

_CIRCLE = 1 << 20
_BLOCK_TEXTS = 1000
_BLOCK_SHINGLES = 1 << 20

_MAP_BITS = 1 << 15  # of one bitmap of Spark's bitmap functions
_MOST_MAPS = 1 << 13
_BITS_PER_ID = 16


def banding(similarity: int) -> tuple[int, int]:
    """Bands and rows per band that miss a pair of just that similarity (in percent) with probability MISSED."""
    rows = 8 if similarity >= 85 else 7 if similarity >= 80 else 5
    return math.ceil(math.log(MISSED) / math.log(1 - (similarity / 100) ** rows)), rows


@lru_cache(maxsize=2)
def _shifts(coordinates: int) -> np.ndarray:
    """Row x holds the second permutation's values from place x on, one per coordinate."""
    values = np.random.default_rng(5).permutation(_CIRCLE).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates]]), coordinates)


def shingle_sets(column: pa.Array):
    """The sorted distinct 64-bit shingle hashes of every text.

    A shingle is SHINGLE_WORDS words in a row, A-Z in lower case; fewer words are one shingle, none give an empty set.
    """
    for piece in text_slices(column):
        data = LOWER[piece.data]
        words = find_words(data, piece.offsets, SPACED_WORD)
        terms = SpanHasher(data).spans(words.starts, words.ends)
        for row in range(piece.rows):
            own = terms[words.offsets[row] : words.offsets[row + 1]]
            n = min(len(own), SHINGLE_WORDS)
            found = np.zeros(max(len(own) - n + 1, 0) if n else 0, np.uint64)
            for k in range(n):
                found = mix(found + own[k : k + len(found)] + np.uint64(k + 1))
            yield np.unique(found)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a set: the least value of each coordinate over its shingles."""
    places = (mix(shingles + np.uint64(77)) % np.uint64(_CIRCLE)).astype(np.int64)
    shifts = _shifts(coordinates)
    least = np.full(coordinates, _CIRCLE, np.int32)
    for lo in range(0, len(places), 4096):
        np.minimum(least, shifts[places[lo : lo + 4096]].min(axis=0), out=least)
    return least


def _signatures(docs: DataFrame, similarity: int) -> DataFrame:
    """Per document: n_shingles, a digest of its shingle set and the hash of each band."""
    bands, width = banding(similarity)

    def run(batches):
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        factors = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            sizes, low, high, buckets = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                low.append(shingles.sum(dtype=np.uint64))
                high.append(mix(shingles).sum(dtype=np.uint64))
                if len(shingles):
                    rows = signature(shingles, bands * width).reshape(bands, width).astype(np.uint64)
                    buckets.append(signed(mix((rows * factors).sum(axis=1, dtype=np.uint64) ^ salt)))
                else:
                    buckets.append(None)
            columns = [pa.array(sizes, pa.int64()), *(pa.array(signed(np.array(x, np.uint64))) for x in (low, high)), pa.array(buckets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "low", "high", "buckets"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, low long, high long, buckets array<long>")


def linked(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set the first one it is joined to by links of at least the given similarity in percent."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, (1 << 22) // len(sets))
    for lo in range(0, int(place[-1]) + 1, step):
        a, b = np.searchsorted(place, [lo, lo + step])
        member = np.zeros((len(sets), step), np.float32)
        member[owner[a:b], place[a:b] - lo] = 1
        common += member @ member.T
    near = 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    while True:
        least = np.where(near, label[None, :], len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _links(members: DataFrame, similarity: int) -> DataFrame:
    """Confirmed links among the texts of every group; a group's links are as few as join what belongs together."""

    def settle(ids, sets):
        label = linked(sets, similarity)
        ids = np.array(ids)
        moved = label != np.arange(len(ids))
        return ids[moved], ids[label[moved]]

    def run(batches):
        at, ids, sets = None, [], []
        for batch in batches:
            found = []
            for group, doc, shingles in zip(*(batch.column(name).to_pylist() for name in ("group", "doc_id", "shingles")), strict=True):
                if group != at:
                    if len(ids) > 1:
                        found.append(settle(ids, sets))
                    at, ids, sets = group, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles, np.uint64))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if len(ids) > 1:
            a, b = settle(ids, sets)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return members.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long")


def _groups(texts: DataFrame) -> DataFrame:
    """Texts to compare: group and doc_id, for every set of texts that share a band.

    Bands that hold the same texts count once.  A large band is dealt into blocks and each pair of blocks is a
    group, so a group has a bounded size and still every two texts of the band meet.
    """
    held = texts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    key = F.xxhash64("doc_id")
    kinds = held.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(key).alias("x"), F.sum(F.shiftright(key, 20)).alias("y")
    )
    blocks = F.greatest(F.ceil(F.col("n") / _BLOCK_TEXTS), F.ceil(F.col("size") / _BLOCK_SHINGLES))
    chosen = kinds.where("n > 1").groupBy("n", "size", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", F.least(blocks, "n").cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(3)), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = held.join(chosen, "bucket").select("doc_id", "bucket", block.alias("own"), other.alias("other"))
    return met.select("doc_id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"))


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs without most rows whose doc_id is not among ids.

    A filter of one bit per hashed id, 32 MB at most, is tested where the rows are read, so that the texts of the
    others are never shuffled.  It keeps every row that is wanted, and a few more.
    """
    maps = min(_MOST_MAPS, ids.count() * _BITS_PER_ID // _MAP_BITS + 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(maps * _MAP_BITS))
    part, bit = F.floor(place / _MAP_BITS), place % _MAP_BITS
    held = ids.select(part.alias("part"), bit.alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("map"))
    byte = F.conv(F.hex(F.substring("map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("part", part).join(F.broadcast(held), "part").where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents that links of at least `similarity` percent join.

    docs has doc_id (unique) and text.  Two documents are linked when the Jaccard similarity of their shingle sets
    reaches the threshold.  Returns doc_id, n_shingles and component_id, the smallest doc_id of the group; a document
    without words (null, empty) is alone.  Documents with equal sets are compared once, whatever their number.
    Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    signed_docs = materialize(_signatures(docs, similarity), "signatures")
    same = ["low", "high", "n_shingles"]
    filled = signed_docs.where("n_shingles > 0")
    first = materialize(filled.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-sets")
    texts = filled.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = materialize(_groups(texts), "candidate-groups")

    def sets(batches):
        for batch in batches:
            shingles = [s.tobytes() for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shingles, pa.binary())], ["doc_id", "shingles"])

    candidates = materialize(groups.select("doc_id").distinct(), "candidates")
    wanted = _likely(docs, candidates).join(candidates, "doc_id", "left_semi")
    members = groups.join(wanted.mapInArrow(sets, "doc_id long, shingles binary"), "doc_id")
    joined = components(_links(members, similarity))
    copies = first.where("copies > 1").select(*same, "first")
    found = signed_docs.select("doc_id", *same).join(copies, same, "left").withColumn("first", F.coalesce("first", "doc_id"))
    return found.join(joined.withColumnRenamed("node", "first"), "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 85 percent; the first of each group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(base_dir, "documents")), similarity=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

"""Benchmark passages inside training documents, found by a positional inverted index.

The words of the documents are indexed in shards: for every word that the
benchmark items use, a shard stores the ascending positions at which it stands.
A phrase is looked up from its rarest word over the whole corpus: that word's
positions, shifted by its place in the phrase, are the only possible starts, and
intersecting them with the lists of the next rarest words leaves the exact
matches.  Items are searched in blocks of bounded size, so neither side has to fit
anywhere as a whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.text_arrays import LOWER, PLAIN_WORD, SpanHasher, find_words, signed, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

PHRASE_WORDS = 10
NEAR_WORDS = 8
NEAR_SLACK = 2
ITEM_BLOCK_BYTES = 4 << 20

_PAIRS_AT_ONCE = 1 << 20


def _word_terms(piece):
    """Words of a text slice and the hash of each, the term it is indexed under."""
    data = LOWER[piece.data]
    words = find_words(data, piece.offsets, PLAIN_WORD)
    return words, signed(SpanHasher(data).spans(words.starts, words.ends))


def item_phrases(texts: list[str | None], length: int = PHRASE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of `length` words: their terms (0 beyond the end of a shorter item) and the item of each.

    An item with fewer words is one phrase; one without words has none.
    """
    rows, owners = [], []
    for piece in text_slices(pa.array(texts, pa.string())):
        words, terms = _word_terms(piece)
        for i in range(piece.rows):
            own = terms[words.offsets[i] : words.offsets[i + 1]]
            if len(own) >= length:
                found = np.lib.stride_tricks.sliding_window_view(own, length)
            else:
                found = np.pad(own, (0, length - len(own)))[None, :][: len(own)]
            rows.append(found)
            owners.append(np.full(len(found), piece.first_row + i))
    if not rows:
        return np.zeros((0, length), np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(owners)


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Postings of the given terms over all documents.

    One row per shard and term holds `gaps`, the distances between the word
    positions of the term in the shard.  One row per shard without a term holds its
    doc_ids and, as gaps, the number of words of each document.
    """
    terms = np.unique(terms)

    def run(batches):
        part, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                words, found = _word_terms(piece)
                place = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
                positions = np.flatnonzero(terms[place] == found) if len(terms) else np.zeros(0, np.int64)
                order = np.argsort(place[positions], kind="stable")
                positions, used = positions[order], place[positions][order]
                first = np.flatnonzero(np.diff(used, prepend=-1))
                gaps = np.diff(positions, prepend=0)
                gaps[first] = positions[first]
                own = batch.column("doc_id").slice(piece.first_row, piece.rows)
                sizes = np.diff(words.offsets).astype("<u4")
                ends = np.append(first, len(used)) * 4
                lists = pa.Array.from_buffers(
                    pa.large_binary(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(gaps.astype("<u4"))]
                ).cast(pa.binary())
                key = (part << 32) + shard
                shard += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first) + 1, key, np.int64)),
                        pa.array([None, *terms[used[first]].tolist()], pa.int64()),
                        pa.concat_arrays([pa.array([sizes.tobytes()], pa.binary()), lists]),
                        pa.array([own.to_numpy(zero_copy_only=False).astype("<i8").tobytes(), *[None] * len(first)], pa.binary()),
                    ],
                    ["shard", "term", "gaps", "doc_ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "shard long, term long, gaps binary, doc_ids binary")


def _pairs(phrases, rarity, lists, size):
    """Candidate (phrase, start) pairs from the postings of each phrase's rarest word, some at a time."""
    rarest = np.argmin(rarity, axis=1)
    for p, place in enumerate(rarest.tolist()):
        starts = lists.get(int(phrases[p, place]))
        if starts is not None:
            starts = starts - place
            yield p, starts[(starts >= 0) & (starts < size)]


def search_shard(phrases, rarity, lists, sizes, near_words=NEAR_WORDS, slack=NEAR_SLACK):
    """Exact and near matches of the phrases in one shard.

    phrases: terms by phrase and place, 0 for none.  rarity: the corpus count of each,
    infinite where there is no term.  lists: word positions by term.  sizes: words of
    each document.  Returns (phrase, start, exact) arrays; a start counts words from
    the start of the shard.  A match is near when at least near_words of the phrase's words
    stand within `slack` words of their place around its rarest word.
    """
    size = int(sizes.sum())
    terms_at = np.zeros(size + 2 * phrases.shape[1] + 2 * slack, np.int64)
    for term, positions in lists.items():
        terms_at[positions + slack] = term
    document = np.repeat(np.arange(len(sizes)), sizes)
    counts = (phrases != 0).sum(axis=1)
    order = np.argsort(rarity, axis=1, kind="stable")
    found, held, waiting = [], [], 0

    def settle():
        phrase = np.concatenate([np.full(len(s), p) for p, s in held])
        start = np.concatenate([s for _, s in held])
        ends = start + counts[phrase] - 1
        inside = ends < size
        phrase, start, ends = phrase[inside], start[inside], ends[inside]
        inside = document[start] == document[ends]
        phrase, start = phrase[inside], start[inside]
        exact_phrase, exact_start = phrase, start
        for k in range(1, phrases.shape[1]):
            place = order[exact_phrase, k]
            wanted = phrases[exact_phrase, place]
            same = (wanted == 0) | (terms_at[exact_start + place + slack] == wanted)
            exact_phrase, exact_start = exact_phrase[same], exact_start[same]
        found.append((exact_phrase, exact_start, np.ones(len(exact_start), bool)))
        full = counts[phrase] == phrases.shape[1]
        phrase, start = phrase[full], start[full]
        hits = np.zeros(len(start), np.int64)
        for k in range(phrases.shape[1]):
            wanted = phrases[phrase, k]
            close = np.zeros(len(start), bool)
            for shift in range(2 * slack + 1):
                close |= terms_at[start + k + shift] == wanted
            hits += close
            alive = hits + (phrases.shape[1] - 1 - k) >= near_words
            phrase, start, hits = phrase[alive], start[alive], hits[alive]
        found.append((phrase, start, np.zeros(len(start), bool)))

    for p, starts in _pairs(phrases, rarity, lists, size):
        held.append((p, starts))
        waiting += len(starts)
        if waiting >= _PAIRS_AT_ONCE:
            settle()
            held, waiting = [], 0
    if held:
        settle()
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search_block(docs: DataFrame, items: list, length: int) -> DataFrame:
    """Per document: n_words and the spans of exact and near matches of one block of items."""
    names = [str(item_id) for item_id, _ in items]
    phrases, owners = item_phrases([text for _, text in items], length)
    index = materialize(build_index(docs, phrases[phrases != 0]), "phrase-index")
    totals = dict(index.where("term is not null").groupBy("term").agg(F.sum(F.length("gaps") / 4)).collect())
    rarity = np.where(phrases == 0, np.inf, np.array([totals.get(t, 0.0) for t in phrases.ravel().tolist()]).reshape(phrases.shape))

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        lists, sizes, ids = {}, None, None
        for term, gaps, doc_ids in zip(rows["term"], rows["gaps"], rows["doc_ids"], strict=True):
            values = np.frombuffer(gaps, "<u4").astype(np.int64)
            if term is None:
                sizes, ids = values, np.frombuffer(doc_ids, "<i8")
            else:
                lists[term] = np.cumsum(values)
        phrase, start, exact = search_shard(phrases, rarity, lists, sizes)
        borders = np.cumsum(sizes) - sizes
        row = np.searchsorted(borders, start, side="right") - 1
        spans = [[] for _ in range(len(ids))]
        n = (phrases != 0).sum(axis=1)
        for r, p, s, e in zip(row.tolist(), phrase.tolist(), (start - borders[row]).tolist(), exact.tolist(), strict=True):
            spans[r].append({"item_id": names[owners[p]], "start": s, "stop": s + int(n[p]), "exact": e})
        span = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("exact", pa.bool_())])
        return pa.table({"doc_id": pa.array(ids), "n_words": pa.array(sizes), "spans": pa.array(spans, pa.list_(span))})

    schema = "doc_id long, n_words long, spans array<struct<item_id:string,start:long,stop:long,exact:boolean>>"
    return index.groupBy("shard").applyInArrow(run, schema)


def find_items(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Where the phrases of benchmark items occur in documents.

    docs has doc_id and text, items item_id and text.  Returns one row per document: doc_id,
    n_words, and spans, an array of (item_id, start, stop, exact) in words of the
    document.  Words are runs of digits, letters and characters beyond ASCII, compared
    with A-Z in lower case.  A null text has no words; items with a null id or text are left out;
    without items every document has no spans.  Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id is not null")
    items = items.where("item_id is not null and text is not null").select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / ITEM_BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for k in range(blocks):
        part = _search_block(docs, items.where(block == k).collect(), length)
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"))


def covered(spans) -> F.Column:
    """Number of words that lie in at least one of the spans (structs with start and stop)."""
    empty = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"]))),
        empty,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["stop"] - F.greatest(s["start"], a["to"]))).alias("n"),
            F.greatest(a["to"], s["stop"]).alias("to"),
        ),
        lambda a: a["n"],
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Per document: how many of its words benchmark phrases cover, and by which items.

    Returns doc_id, n_words, n_hit, n_items, items (ids as sorted strings), contaminated
    (whether any word is hit) and near_items (ids with a near match).
    """
    exact = F.filter("spans", lambda s: s["exact"])
    near = F.filter("spans", lambda s: ~s["exact"])
    ids = lambda spans: F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["item_id"])))
    return (
        find_items(docs, items, length)
        .select("doc_id", "n_words", covered(exact).alias("n_hit"), ids(exact).alias("items"), ids(near).alias("near_items"))
        .withColumn("n_items", F.size("items").cast("long"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document, the item ids as a digest."""
    docs, items = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items"
    )

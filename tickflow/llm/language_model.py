"""Document scores from a language model by partial matching, beside a word-count baseline.

The model predicts each byte from the longest context it knows.  A byte that never followed that context
costs an escape to the next shorter one, where the bytes already ruled out are excluded.  The counts of all
byte strings of the training texts are gathered in Spark and stay there as a table.  They are dealt out by the
bytes before the last, so that each group holds every longer context it needs as a trie of its own.  The
probabilities of the most frequent strings are held in memory; those of all others are looked up by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.language import fold
from tickflow.llm.text_arrays import LOWER, SPACED_WORD, SpanHasher, find_words, signed, text_slices
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

ORDER = 5
#: Up to this context length, the strings are few enough whatever the corpus and go to every group.
SHORT_ORDER = 2
TRIE_STRINGS = 1_000_000
COMMON_WORDS = 1 << 20

#: Ends every text and stands before its first byte; UTF-8 never uses it.
END = 0xFF

_HELD_COUNTS = 1 << 21
_LEAST_GROUPS = 512
_GROUP_STRINGS = 1 << 17


def byte_strings(piece, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of a slice's texts, ends included, with the `order` bytes before it as one integer; and texts' first entries."""
    rows = np.arange(piece.rows)
    padded = np.full(len(piece.data) + (piece.rows + 1) * order, END, np.uint8)
    padded[np.arange(len(piece.data)) + np.repeat((rows + 1) * order, piece.lengths)] = LOWER[piece.data]
    strings = padded[order:].astype(np.int64)
    for back in range(1, order + 1):
        strings |= padded[order - back : len(padded) - back].astype(np.int64) << (8 * back)
    ends = piece.offsets[1:] + rows * order
    wanted = np.ones(len(strings), bool)
    for beyond in range(1, order):
        wanted[ends + beyond] = False
    return strings[wanted], piece.offsets[:-1] + rows


class _Counts:
    """Counts of keys over the slices of a task, merged whenever they have grown."""

    def __init__(self):
        self.keys, self.numbers, self.size, self.merged = [], [], 0, 0

    def add(self, values: np.ndarray) -> bool:
        """Count the values; True once there are so many keys that they should be handed on."""
        keys, numbers = np.unique(values, return_counts=True)
        self.keys.append(keys), self.numbers.append(numbers)
        self.size += len(keys)
        if self.size > max(_HELD_COUNTS // 2, 2 * self.merged):
            self.keys, self.numbers = ([x] for x in self.total())
            self.size = self.merged = len(self.keys[0])
        return self.merged > _HELD_COUNTS // 2

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(self.numbers), len(keys)).astype(np.int64)


def _words(piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's words, A-Z in lower case, and the first word of every text."""
    data = LOWER[piece.data]
    words = find_words(data, piece.offsets, SPACED_WORD)
    return signed(SpanHasher(data).spans(words.starts, words.ends)), words.offsets


def _gather(docs: DataFrame) -> DataFrame:
    """Counts of all byte strings (kind 0) and words (kind 1) of the texts: kind, key and n."""

    def out(kind, counts):
        keys, numbers = counts.total()
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(numbers)], ["kind", "key", "n"])

    def run(batches):
        held = [_Counts(), _Counts()]
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                for kind, values in enumerate((byte_strings(piece)[0], _words(piece)[0])):
                    if held[kind].add(values):
                        yield out(kind, held[kind])
                        held[kind] = _Counts()
        for kind in range(2):
            yield out(kind, held[kind])

    return docs.select("text").mapInArrow(run, "kind byte, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame, most: int) -> int:
    """The lowest count from which on there are no more than `most` keys."""
    level = F.floor(F.log2("n") * 8)
    total = 0
    for step, keys in sorted(counts.groupBy(level).count().collect(), reverse=True):
        total += keys
        if total > most:
            return int(np.floor(2 ** ((step + 1) / 8))) + 1
    return 1


def _sorted_table(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of a two-column table, by key."""
    keys, values = (column.to_numpy() for column in pairs.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def _endings(keys: np.ndarray, numbers: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings cut to their last byte and the `order` bytes before it, with their counts."""
    keys, place = np.unique(keys & ((1 << (8 * order + 8)) - 1), return_inverse=True)
    return keys, np.bincount(place, numbers, len(keys)).astype(np.int64)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, place, -1)


class PartialMatching:
    """Sorted strings and contexts by order, with the totals that escapes and exclusions need.

    strings continue the orders of `shorter`, if that is given.
    """

    def __init__(self, strings: list[tuple[np.ndarray, np.ndarray]], shorter: PartialMatching | None = None):
        self.strings, self.contexts = (list(shorter.strings), list(shorter.contexts)) if shorter else ([], [])
        for order, (keys, numbers) in enumerate(strings, len(self.strings)):
            context, first = np.unique(keys >> 8, return_index=True)
            ends = np.append(first[1:], len(keys))
            sums = np.append(0, np.cumsum(numbers))
            kinds = ends - first
            excluded = np.zeros(len(context), np.int64)
            if order:
                shorter = _find(self.strings[-1][0], keys & ((1 << (8 * order)) - 1))
                excluded = np.diff(np.append(0, np.cumsum(self.strings[-1][1][shorter]))[np.append(first, len(keys))]) if len(keys) else excluded
            self.strings.append((keys, numbers))
            self.contexts.append((context, sums[ends] - sums[first], kinds, excluded))

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the bytes before it."""
        score = np.zeros(len(strings))
        active = np.arange(len(strings))
        gone_mass, gone_kinds = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64)
        for order in range(len(self.strings) - 1, -1, -1):
            keys, numbers = self.strings[order]
            context, mass, kinds, excluded = self.contexts[order]
            own = strings[active] & ((1 << (8 * order + 8)) - 1)
            place = _find(context, own >> 8)
            known = np.flatnonzero(place >= 0)
            place, at = place[known], active[known]
            left, fresh = mass[place] - gone_mass[at], kinds[place] - gone_kinds[at]
            hit = _find(keys, own[known])
            seen = hit >= 0
            score[at[seen]] += np.log10((2 * numbers[hit[seen]] - 1) / (2 * left[seen]))
            missed = ~seen & (fresh > 0)
            score[at[missed]] += np.log10(fresh[missed] / (2 * left[missed]))
            gone_mass[at], gone_kinds[at] = excluded[place], kinds[place]
            done = np.zeros(len(active), bool)
            done[known[seen]] = True
            active = active[~done]
        score[active] -= np.log10(256 - gone_kinds[active])
        return score


class StoredMatching:
    """Partial matching over a stored table of string counts (key, n) of any size."""

    def __init__(self, counts: DataFrame, held: int):
        self.counts = counts
        self.groups = max(_LEAST_GROUPS, counts.count() // _GROUP_STRINGS)
        ending = F.col("key").bitwiseAND(F.lit((1 << (8 * SHORT_ORDER + 8)) - 1))
        short = _sorted_table(counts.groupBy(ending.alias("key")).agg(F.sum("n").alias("n")))
        self.short = PartialMatching([_endings(*short, order) for order in range(SHORT_ORDER + 1)])
        frequent = counts.where(F.col("n") >= _least_count(counts, held)).select(F.col("key").alias("string"))
        self.held = _sorted_table(self.look_up(frequent))

    def look_up(self, strings: DataFrame) -> DataFrame:
        """Each different string of a one-column table with its log10 probability: string and log10."""
        short = self.short

        def run(table: pa.Table) -> pa.Table:
            keys, numbers = (table.column(name).to_numpy() for name in ("key", "n"))
            asked = np.unique(keys[numbers == 0])
            known = numbers > 0
            longer = [_endings(keys[known], numbers[known], order) for order in range(SHORT_ORDER + 1, ORDER + 1)] if len(asked) else []
            return pa.table({"string": asked, "log10": PartialMatching(longer, short).log10(asked)})

        asked = strings.toDF("key").distinct().withColumn("n", F.lit(0).cast("long"))
        before = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * SHORT_ORDER + 8)) - 1))
        group = F.pmod(F.xxhash64(before), F.lit(self.groups)).alias("group")
        return self.counts.select("key", "n").unionAll(asked).groupBy(group).applyInArrow(run, "string long, log10 double")

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the bytes before it."""
        asked = self.counts.sparkSession.createDataFrame(pa.table({"string": strings}))
        keys, values = _sorted_table(self.look_up(asked))
        return values[_find(keys, strings)]


class LanguageModel:
    """The partial-matching model with the training texts' word counts."""

    def __init__(self, matching: StoredMatching, words: DataFrame, common, tokens: int, distinct: int, texts: int):
        self.matching, self.words, self.common = matching, words, common
        self.tokens, self.distinct, self.texts = tokens, distinct, texts


def fit_language_model(docs: DataFrame, trie_strings: int = TRIE_STRINGS) -> LanguageModel:
    """Learn from the whole texts of all given documents; null texts are empty.

    trie_strings bounds the strings whose probabilities are held in memory; it does not change any score.
    """
    counts = materialize(_gather(docs), "string-counts")
    matching = StoredMatching(counts.where("kind = 0").select("key", "n"), trie_strings)
    words = counts.where("kind = 1").select(F.col("key").alias("word"), "n")
    texts = docs.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = _sorted_table(words.where(F.col("n") >= _least_count(words, COMMON_WORDS)))
    return LanguageModel(matching, words, common, total + texts, distinct + (texts > 0), texts)


def _held_scores(piece, held: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Per text of a slice, the sum of the values of its strings in the table held, and the other strings."""
    strings, first = byte_strings(piece)
    distinct, place = np.unique(strings, return_inverse=True)
    found = _find(held, distinct)
    rare = np.flatnonzero((found < 0)[place])
    borders = np.searchsorted(rare, np.append(first, len(strings)))
    others = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(strings[rare]))
    del strings
    own = np.where(found >= 0, values[found] if len(values) else 0.0, 0.0)
    return np.add.reduceat(own[place], first), others


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text.

    Returns doc_id, n_tokens (words and the end), n_known (those that training texts have), base_score, the log10
    probability under add-one smoothed word counts, and score, the log10 probability of the text's bytes and its
    end under partial matching.  Words and strings too rare for the tables in memory are looked up by a join.
    """
    (held, values), (common, numbers) = model.matching.held, model.common
    weights = np.log10(numbers + 1.0)

    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                score, rare_strings = _held_scores(piece, held, values)
                words, offsets = _words(piece)
                kinds, place = np.unique(words, return_inverse=True)
                found = _find(common, kinds)
                known = np.append(0, np.cumsum((found >= 0)[place]))
                weight = np.append(0, np.cumsum(np.where(found >= 0, weights[found] if len(weights) else 0.0, 0.0)[place]))
                rare = np.flatnonzero(found[place] < 0)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, offsets).astype(np.int32)), pa.array(words[rare]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(piece.first_row, piece.rows),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(known[offsets])),
                        pa.array(np.diff(weight[offsets])),
                        pa.array(score),
                        lists,
                        rare_strings,
                        pa.array(np.arange(row, row + piece.rows)),
                    ],
                    ["doc_id", "words", "known", "weight", "score", "rare", "rare_strings", "row"],
                )
                row += piece.rows

    schema = "doc_id long, words long, known long, weight double, score double, rare array<long>, rare_strings array<long>, row long"
    scored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.words, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra"))
    strings = scored.select("row", F.explode("rare_strings").alias("string"))
    strings = strings.join(model.matching.look_up(strings.select("string")), "string").groupBy("row").agg(F.sum("log10").alias("rest"))
    ends = float(np.log10(model.texts + 1))
    per_token = float(np.log10(model.tokens + model.distinct + 1))
    n_tokens: Column = F.col("words") + 1
    return scored.drop("rare", "rare_strings").join(rare, "row", "left").join(strings, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        (F.col("weight") + F.coalesce("extra", F.lit(0.0)) + ends - n_tokens * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of six of seven folds; held_out marks the seventh."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    model = fit_language_model(docs.where(fold(7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )

"""Exact text operators against brute force on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickflow.llm import near_duplicates, phrase_index, repeat_index

DOCS = "doc_id long, text string"
WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "ei", "on", "ur")]


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def plain_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def test_phrases_against_every_window(spark):
    draw = random.Random(3)
    items = [("a1", sentence(draw, 25)), ("a2", "Été-Ka7 zon"), ("a10", "..."), ("a3", None), ("a4", "da da da da da da da da da da da da")]
    texts = [None, "", "été KA7? zon", "zon été ka7", "da " * 40, "!!"]
    for _ in range(30):
        words = items[0][1].split()
        at = draw.randrange(16)
        cut = words[at : at + draw.choice([8, 9, 10, 14])]
        texts.append(f"{sentence(draw, draw.randrange(30))}, {'. '.join(cut).upper()} {sentence(draw, draw.randrange(9))}")
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    found = {r.doc_id: r for r in phrase_index.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, names = plain_words(text), set(), set()
        for name, item in items:
            own = plain_words(item)
            n = min(len(own), 10)
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1) if n else ():
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(name)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) == (len(words), len(hit), sorted(names), bool(hit)), text


def repeated_bytes(texts, length):
    """Per text, whether each byte lies in a string of `length` bytes that starts more than once."""
    seen = {}
    for i, text in enumerate(texts):
        for k in range(len(text) - length + 1):
            seen.setdefault(text[k : k + length], []).append((i, k))
    gone = [[False] * len(t) for t in texts]
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k : k + length] = [True] * length
    return gone


@pytest.mark.parametrize("crowded", [1 << 18, 100])
def test_repeated_strings_against_every_window(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeat_index, "CROWDED_BYTES", crowded)
    draw = random.Random(crowded)
    shared = [sentence(draw, 12) + "é" for _ in range(4)]
    texts = [None, "", "short", "ab" * 60, "x" * 45, "x" * 39, shared[0] * 3]
    texts += [sentence(draw, draw.randrange(12)) + draw.choice(shared)[draw.randrange(20) :] + sentence(draw, draw.randrange(12)) for _ in range(60)]
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(4)
    found = {r.doc_id: r for r in repeat_index.remove_repeated_strings(docs, 40).collect()}
    bodies = [(t or "").encode() for t in texts]
    for i, (body, gone) in enumerate(zip(bodies, repeated_bytes(bodies, 40), strict=True)):
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(body), sum(gone), spans, kept), i


def test_rows_of_a_common_string_are_dealt_out(spark, monkeypatch):
    """Lines of one character are a single string over and over; no task may hold all places of it."""
    monkeypatch.setattr(repeat_index, "CROWDED_BYTES", 100)
    docs = spark.createDataFrame([(i, "-" * (900 + i)) for i in range(30)], DOCS).repartition(4)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [r["count"] for r in repeat_index.repeated_parts(docs, 40).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) > 20_000 and max(sizes) < sum(sizes) / 2


@pytest.mark.parametrize(("similarity", "block"), [(80, 1000), (85, 5)])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, similarity, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", block)
    draw = random.Random(similarity)
    texts = [None, "", " \t ", "One two", "one  TWO", "two one"]
    for _ in range(8):
        words = sentence(draw, draw.choice([12, 60, 200])).split()
        for _ in range(7):
            texts.append(" ".join(words))
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(4)
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, similarity).collect()}
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n = min(len(words), 5)
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("most", [1 << 13, 1])
def test_likely_rows_hold_all_wanted_ones(spark, monkeypatch, most):
    monkeypatch.setattr(near_duplicates, "_MOST_MAPS", most)
    docs = spark.range(50_000).selectExpr("id * 7 as doc_id", "'x' as text")
    found = {r.doc_id for r in near_duplicates._likely(docs, docs.where("doc_id % 10 = 0").select("doc_id")).collect()}
    assert {7 * i for i in range(0, 50_000) if 7 * i % 10 == 0} <= found and len(found) < 20_000

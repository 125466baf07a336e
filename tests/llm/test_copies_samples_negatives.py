"""Exact copies, importance resampling and hard negatives against plain computations over small made-up tables."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import exact_copies, hard_negatives, importance
from tickflow.llm.crc_arrays import run_checksums
from tickflow.llm.hilbert import hilbert_keys

DOCS = "doc_id long, text string, keep_id string"


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.length(text).cast("string")], ids=["sha256", "length"])
def test_equal_texts_share_one_document(spark, digest):
    """Also with a digest that many different texts share."""
    texts = ["one", "two", None, "", "one ", "One", "é", "é", "long " * 50_000, "long " * 49_999 + "short"]
    rows = [(i, texts[i * i % len(texts)]) for i in range(60)] + [(100 + i, "common") for i in range(200)] + [(7, texts[49 % len(texts)]), (None, "one")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS).repartition(5)
    groups = collections.defaultdict(list)
    for i, text in rows[:-1]:
        groups[text or ""].append(i)
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_copies.exact_groups(docs, digest).collect())) == want


def test_checksums_of_joined_words():
    words = [b"a", b"word", b"x" * 63, b"y" * 64, b"z" * 65, "über".encode(), b"long" * 5000, b"end"]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    for n, found in enumerate(run_checksums(data, ends - [len(w) for w in words], ends, 3), 1):
        assert found.tolist() == [zlib.crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("percent", [0, 5, 100])
def test_resampling(spark, percent):
    draw = np.random.default_rng(4)
    words = ["tick", "Price", "window", "déjà", "a1", "x" * 70, "--", "42"]
    texts = [None, "", "two words", *(" ".join(draw.choice(words, size=draw.integers(1, 60))) for _ in range(300))]
    items = ["the price of a tick", "window window", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("x")).repartition(4)
    target = spark.createDataFrame([(x,) for x in items], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in importance.resample(docs, target, percent).collect()}

    own = [features(t) for t in texts]
    corpus, wanted = (collections.Counter(b for _, f in held for b in f) for held in (own, map(features, items)))
    ratio = lambda b: (wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))
    want, able = {}, []
    for i, (n, f) in enumerate(own):
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in f)
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None)
        able += [i] if n >= 20 else []
    able.sort(key=lambda i: (-want[i][2], i))
    want |= {i: (*want[i][:3], rank) for rank, i in enumerate(able[: percent * len(able) // 100], 1)}
    assert found == want


def test_kth_key_among_ties(spark):
    rows = [(i % 7, i // 3) for i in range(500)]
    scored = spark.createDataFrame(rows, "score long, doc_id long").repartition(3)
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    for k in (1, 2, 250, 499, 500):
        assert importance.kth_key(scored, k) == ordered[k - 1]
    with pytest.raises(ValueError, match="fewer rows"):
        importance.kth_key(scored, 501)


def plain_negatives(rows, anchors, positives, negatives):
    held = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and v and None not in v and all(map(math.isfinite, v))]
    out = []
    for a, label, v in held:
        if a not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, other, w in held if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_GROUP", 8)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 5))
    rows = [(i, int(draw.integers(3)), (centres[i % 6] + draw.normal(size=5) / 3).round(2).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, [0.5] * 5) for i in range(100)]  # many equal vectors
    rows += [(500, 1, [1e9] * 5), (501, 2, [4e8] * 5), (502, 1, [-3e7, 0.0, 0.0, 0.0, 0.0])]  # products beyond 2**53
    rows += [(510, 0, [1.0, 2.0]), (511, 1, [1.0, 1.0]), (512, 0, [2.0, 1.0]), (513, 0, [0.0, 0.0])]  # another length
    odd = [(520, None, [1.0] * 5), (521, 1, None), (522, 1, []), (523, 1, [math.nan] * 5), (524, 1, [None] + [1.0] * 4), (525, 1, [math.inf] * 5), (None, 1, [1.0] * 5)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x")).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows + odd, range(0, 600, 10), 3, 4)


def test_score_beyond_64_bits_stops_the_job(spark):
    vectors = spark.createDataFrame([(i, 0, [1e30, 1.0]) for i in range(3)], "vec_id long, label int, embedding array<double>")
    with pytest.raises(Exception, match="does not fit 64 bits"):
        hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect() == []


def test_curve_visits_neighbours():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    along = cells[np.argsort(np.array(hilbert_keys(cells, 3), object))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()

"""Vector search, packing and language-model scores against plain computations; classifiers on held-out texts."""

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import language, language_model, packing, quality, vector_topk

DOCS = "doc_id long, text string"


def test_top_k_against_all_products(spark):
    draw = np.random.default_rng(1)
    rows = {i: draw.normal(size=8).round(2).tolist() for i in range(300)}
    rows |= {300 + i: rows[i] for i in range(20)}
    rows |= {320: [2e5, 0.0] * 4, 321: [-3e6] * 8, 350: [7e5, 1.0] * 4}  # components and products of any size count
    rows |= {i: [1.0] * 8 for i in range(360, 399)}  # more ties than k
    odd = [(400, None), (401, []), (402, [float("nan")] * 8), (403, [None] + [1.0] * 7), (404, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    found = collections.defaultdict(list)
    for r in vector_topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    for q in range(0, 399, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        assert found.pop(q) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert not found


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "  two  spaces\n\n\tand tabs ", "It's 42°, naïve <s> 漢字 😀", "word " * 300, "  x \r\n", "a" * 1000, "a<|endoftext|>b  <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    ids, room = collections.defaultdict(list), collections.defaultdict(int)
    pieces = packing.pack(docs, file, window=64).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += packing.piece_ids(r.ids)
    tokenizer = Tokenizer.from_file(file)
    assert dict(ids) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == room[r.sequence_id] and r.doc_tokens == len(ids[r.doc_id])
        room[r.sequence_id] += r.length
    assert [room[i] for i in range(len(room) - 1)] == [64] * (len(room) - 1)


@pytest.mark.parametrize("text", [" ", "\n", "a", "-", "漢", "a  ", "\u3000"], ids=repr)
def test_ids_of_very_long_runs(text):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    long = f"start {text * 1_000_000} end"
    assert packing.encode(long, file) == Tokenizer.from_file(file).encode(long, add_special_tokens=False).ids


@pytest.mark.parametrize("common", [1 << 20, 2])
def test_word_scores_and_byte_probabilities(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    texts = [None, "", "The cat and the dog", "the CAT sat", "a dog sat and sat", "é unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    model = language_model.fit_language_model(docs.where("doc_id < 5"))
    found = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = collections.Counter(w for own in tokens[:5] for w in own)
    total = counts.total()
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    for context in (b"\xff" * 5, b"e cat", b"zzzzz", b"zz sa"):
        following = (int.from_bytes(context) << 8) + np.arange(256)
        assert (10 ** model.matching.log10(following)).sum() == pytest.approx(1)


def test_strings_beyond_memory_count_in_full(spark):
    texts = ["The cat and the dog", "the CAT sat", "a dog sat and sat", "a cat sat on a dog"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    strings = collections.Counter()
    for text in texts[:3]:
        padded = b"\xff" * 5 + text.lower().encode() + b"\xff"
        strings.update(int.from_bytes(padded[i : i + 6]) for i in range(len(padded) - 5))
    keys, numbers = (np.array(x) for x in zip(*sorted(strings.items()), strict=True))
    whole = language_model.PartialMatching([language_model._endings(keys, numbers, order) for order in range(6)])
    for held in (3, 1000):
        model = language_model.fit_language_model(docs.where("doc_id < 3"), held)
        assert len(model.matching.held[0]) <= held
        for r in language_model.score_texts(docs, model).collect():
            padded = b"\xff" * 5 + texts[r.doc_id].lower().encode() + b"\xff"
            own = np.array([int.from_bytes(padded[i : i + 6]) for i in range(len(padded) - 5)])
            assert r.score == pytest.approx(whole.log10(own).sum())


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_of_held_out_texts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    found = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_isotonic_levels_rise():
    values = np.random.default_rng(2).normal(size=200)
    points, levels = quality.isotonic(values, (values + np.random.default_rng(3).normal(size=200) > 0).astype(float))
    assert (np.diff(points) > 0).all() and (np.diff(levels) > 0).all()


def test_equal_scores_share_a_level_in_any_order():
    for labels in ([0, 1, 0, 1], [1, 0, 1, 0], [1, 1, 0, 0]):
        points, levels = quality.isotonic(np.array([0.3] * 4 + [0.9]), np.array([*labels, 1.0]))
        assert points.tolist() == pytest.approx([0.3, 0.9]) and levels.tolist() == [0.5, 1.0]

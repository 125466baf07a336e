"""Nulls, repeated rows, clashing extra columns, long texts and empty tables through every operator and pipeline stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickflow.llm import (
    chunk_dedup,
    exact_copies,
    importance,
    language,
    language_model,
    main_text,
    near_duplicates,
    packing,
    phrase_index,
    quality,
    repeat_index,
    vector_topk,
)

#: Extra columns named like those that operators make on the way.
EXTRA = ("score", "component_id", "spans", "text_", "n", "start", "digest", "chunks", "statistics", "part", "draw", "ids")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "one very long text goes on and on. " * 20_000


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    """A folder of made-up tables: odd rows, or none at all."""
    folder = str(tmp_path_factory.mktemp(request.param))
    some = "Plain words that make up a text of some length, as good as any other text."
    docs = [
        (None, some, "en", "web", 5), (None, None, None, None, None), (1, None, "en", None, None), (2, "", None, "web", 0),
        (3, some, None, None, None), (3, some, None, None, None), (4, some, "en", "web", 70), (5, LONG, "en", "web", len(LONG)), (6, "1 2 3 !", "de", "web", 7),
    ]
    labels = [(1, 0, 0), (3, 1, 0), (3, 1, 0), (4, 1, None), (5, None, 1), (None, 1, 1), (99, 0, 0)]
    items = [("a", some), ("a", some), (None, some), ("b", None), ("c", "")]
    pages = [(1, None, None), (None, "u", "<p>text"), (2, "u", ""), (3, None, "<<a <b></i>&amp; &#x; &bogus; <div " * 50), (4, "u", "<div>" * 3000 + "deep")]
    vectors = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (100, None), (None, [1.0, 1.0]), (7, [1.0, None]), (8, [3.0])]
    made = {
        "documents": (docs, DOCUMENTS),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id string, text string"),
        "pages": (pages, "page_id long, url string, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in made.items():
        df = spark.createDataFrame(rows if request.param == "odd" else [], schema)
        df.withColumns({name: F.lit("x") for name in EXTRA}).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (chunk_dedup.documents_without_repeats, "documents"),
        (main_text.page_texts, "pages"),
        (language.document_languages, "documents"),
        (phrase_index.contaminated_documents, "documents"),
        (repeat_index.documents_without_long_repeats, "documents"),
        (near_duplicates.document_groups, "documents"),
        (quality.document_quality, "documents"),
        (language_model.document_scores, "documents"),
        (packing.packed_documents, "documents"),
        (exact_copies.document_copies, "documents"),
        (importance.resampled_documents, "documents"),
    ],
)
def test_one_result_per_row(spark, tables, query, table):
    """Operators that compare documents leave out rows without an id; the others keep every row."""
    key = "page_id" if table == "pages" else "doc_id"
    compares = query.__module__.rsplit(".", 1)[1] in ("chunk_dedup", "exact_copies", "phrase_index", "repeat_index", "near_duplicates")
    ids = [r[0] for r in spark.read.parquet(f"{tables}/{table}.parquet").select(key).collect() if r[0] is not None or not compares]
    found = query(spark, tables)
    if "start" in found.columns:
        found = found.where("start = 0")
    assert Counter(r[0] for r in found.select(key).collect()) == Counter(ids)


def test_vectors(spark, tables):
    found = [tuple(r) for r in vector_topk.nearest_vectors(spark, tables).collect()]
    assert found == []


def test_pipeline_stages(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns


def test_repeated_rows_leave_one_document(spark):
    text = "A passage of more than a hundred and twenty bytes that stands in two rows with the same id, as a table may hold a row twice over."
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert [tuple(r) for r in kept.collect()] == [(1, text)]
    cut = [(r.doc_id, r.text) for r in chunk_dedup.remove_repeats(docs).orderBy("doc_id").collect()]
    assert cut == [(1, text), (1, text), (2, "")]

"""Prepare a corpus for language-model training: filter, deduplicate, decontaminate, pack.

Every stage takes (spark, docs, base_dir), where base_dir also holds the tables labels and
benchmark.  All but the last return the columns of docs.  Documents without a doc_id are left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import chunk_dedup, near_duplicates, packing, phrase_index, quality
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that a classifier learnt from the labels takes for bad quality."""
    described = materialize(quality.with_statistics(docs), "text-statistics")
    model = quality.fit_quality(described, spark.read.parquet(table_path(base_dir, "labels")))
    good = quality.score_quality(described, model).where("score >= 0.5").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, once where the table repeats its row."""
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that already stand in an earlier document; n_chars follows the text."""
    cut = chunk_dedup.remove_repeats(docs, carried=[name for name in docs.columns if name != "text"])
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[new.get(name, F.col(f"carried.`{name}`")).alias(name) for name in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = phrase_index.contamination(docs, spark.read.parquet(table_path(base_dir, "benchmark")))
    return docs.join(found.where("not contaminated").select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into token sequences, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of base_dir, each result stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), "corpus")
    return STAGES[-1][1](spark, docs, base_dir)

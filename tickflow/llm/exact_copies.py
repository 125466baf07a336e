"""Exact deduplication: of all documents with the same text, the one with the largest id stays.

Copies meet in three steps, so that no task gets all copies of a frequent text.  Every task first merges the copies it
reads; what is left is merged per digest and salt; the few winners of a text are then merged over all salts.
Every step groups by the digest and the full text, so texts that merely share a digest stay apart.

Null texts count as empty, and empty texts are copies of each other.  Rows without a doc_id are left out.  A row that
the table repeats counts as often as it stands there and gets as many result rows, all alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import table_path
from tickflow.sources.workspace import materialize

SALTS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per document: doc_id, keep_id (the document that stays), group_size, kept and text_sha256.

    The digest only decides where texts meet; a weak one costs time, not correctness.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("content"))
    texts = texts.select("doc_id", "content", digest(F.col("content")).alias("digest"))
    # The salt is the same for all that a task reads: the partial aggregate before the shuffle merges its copies.
    salted = texts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    merged = salted.groupBy("digest", "salt", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = merged.repartition("digest").groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    by_digest = groups.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("texts"))
    repeated = materialize(by_digest.where("group_size > 1"), "copies")

    rows = texts.withColumn("text_sha256", sha256(F.col("content")))
    shared = repeated.where("texts > 1").select("digest")
    if shared.isEmpty():
        return _with_group(rows.drop("content"), repeated, ["digest"])
    # Different texts with one digest: only their documents carry the full text to the join.
    apart = _with_group(rows.join(shared, "digest", "left_semi"), groups.join(shared, "digest", "left_semi"), ["digest", "content"])
    return _with_group(rows.drop("content").join(shared, "digest", "left_anti"), repeated, ["digest"]).unionByName(apart)


def _with_group(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """The result columns of rows, whose group is found by the columns `on`; a row without a group is its own."""
    found = rows.join(groups.select(*on, "keep_id", "group_size"), on, "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_groups(spark.read.parquet(table_path(base_dir, "documents")))

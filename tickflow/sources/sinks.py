"""Tables written batch by batch, safe to retry.

A table is a Parquet directory with one `batch_id=N` folder per write.
Writing batch N replaces that folder only, so a retried micro-batch
replaces its own rows and never duplicates them.  Readers can skip the
current batch to see what earlier batches wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
_EMPTY_BATCH = -1


def with_batch_col(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])


def init_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> None:
    """Create the table with no rows if it does not exist yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{table_dir}/{BATCH_COL}={_EMPTY_BATCH}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/{BATCH_COL}={batch_id}")


def read_table(
    spark: SparkSession, table_dir: str, schema: T.StructType, before_batch: int | None = None
) -> DataFrame:
    """All rows written so far (only batches before before_batch when given)."""
    df = spark.read.schema(with_batch_col(schema)).parquet(table_dir)
    df = df.filter(F.col(BATCH_COL) != _EMPTY_BATCH)
    if before_batch is not None:
        df = df.filter(F.col(BATCH_COL) < before_batch)
    return df


def write_kafka_log(df: DataFrame, bootstrap_servers: str, topic: str, **kafka_options) -> None:
    """Publish a keyed log (key, value, log_offset) to a Kafka topic in offset order.

    Needs the spark-sql-kafka package.  Records are keyed by `key`, so Kafka's
    partitioner keeps each key in one partition; sorting by log_offset within
    each task keeps a key's records in arrival order.
    """
    ordered = df.repartition("key").sortWithinPartitions("log_offset")
    writer = ordered.selectExpr("cast(key as binary) as key", "cast(value as binary) as value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in kafka_options.items():
        writer = writer.option(k, v)
    writer.save()

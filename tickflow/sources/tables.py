"""Readers of the landed tables and logs, always with a fixed schema.

Each reader takes a path (a Parquet file, directory or glob) and returns a
batch DataFrame, or a streaming one with streaming=True.  Streaming file
sources pick up new files as they land; Spark orders them by modification
time, so a log should land in offset order per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickflow import schemas


def stream_path(path: str) -> str:
    """A glob matching exactly `path`, so a landed file or folder can feed a file stream."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _read(spark: SparkSession, path: str, schema: T.StructType, streaming: bool, **options) -> DataFrame:
    if streaming:
        reader = spark.readStream.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(stream_path(path))
    return spark.read.schema(schema).parquet(path)


def spread(scan: DataFrame) -> DataFrame:
    """The rows of a plain scan over at least as many tasks as there are cores, for costly steps such as parsing.

    Only inputs of a few small files are dealt out anew; larger ones have enough tasks and are left as they are.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= cores else scan.repartition(cores)


def read_log(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """A landed partitioned log (tick log or summary log) with its envelope schema."""
    return _read(spark, path, schemas.LOG_ENVELOPE, streaming, **options)


def read_quote_responses(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    return _read(spark, path, schemas.QUOTE_RESPONSE, streaming, **options)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.WATCHLIST, False)


def read_reader_commits(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.READER_COMMITS, False)


def read_kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    **kafka_options,
) -> DataFrame:
    """A Kafka topic in the log envelope (needs the spark-sql-kafka package).

    Kafka's key and value bytes become text, its partition and offset the
    log position and its record timestamp the record time.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in kafka_options.items():
        reader = reader.option(k, v)
    return reader.load().selectExpr(
        "cast(key as string) as key",
        "cast(value as string) as value",
        "partition as log_partition",
        "offset as log_offset",
        "timestamp as record_ts",
    )


def table_path(base_dir: str, name: str) -> str:
    """Path of table `name` in a directory holding one Parquet file per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"

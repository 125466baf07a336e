"""Streaming intake: landed quote responses to the tick log, each tick once.

Responses are read as a stream and the watchlist as a fixed table.  Each micro-batch drops seqs that an earlier batch
already turned into a tick or a reject, so a response that lands again yields nothing new.  Ticks get the next offsets of
their log partition, without gaps, in seq order; where a partition ends is saved with the batch, so a retried
batch gives the same offsets again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.operators import quotes as Q
from tickflow.operators.lateness import chunked_running
from tickflow.operators.positions import CHUNK, DEFAULT_CHUNK_SIZE, offset_chunk, with_partition_state
from tickflow.sources import sinks
from tickflow.streaming import progress as P
from tickflow.streaming.runner import run_stream

QUOTE_TICK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("quote_ts", T.TimestampType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)

END_SCHEMA = T.StructType([T.StructField("log_partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])

QUOTE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def with_offsets(ticks: DataFrame, ends: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Add log_offset: the next offsets of each log partition (ends: END_SCHEMA), in seq order and without gaps."""
    one = ticks.withColumns({"_one": F.lit(1), CHUNK: offset_chunk(F.col("seq"), chunk_size)})
    ranked = with_partition_state(chunked_running(one, ["log_partition"], ["seq"], "_one", "_rank", how="sum"), ends)
    offset = F.coalesce("next_offset", F.lit(0)) + F.col("_rank") - 1
    return ranked.withColumn("log_offset", offset.cast("long")).select(*ticks.columns, "log_offset")


def symbol_partitions(watchlist: DataFrame) -> DataFrame:
    """A log partition of its own for each watched symbol, numbered in the order in which they were added."""
    order = Window.orderBy("added_at", "symbol")  # the watchlist is a small fixed table
    symbols = watchlist.groupBy("symbol").agg(F.min("added_at").alias("added_at"))
    return symbols.select("symbol", F.row_number().over(order).alias("log_partition"))


def quote_stream_to_tick_log(
    spark: SparkSession,
    response_stream: DataFrame,
    watchlist: DataFrame,
    ticks_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    log_partitions: int | None = Q.DEFAULT_LOG_PARTITIONS,
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Write the tick log (a keyed log with typed columns beside the JSON value) and the rejects.

    Keys are hashed to log_partitions; None gives each watched symbol its own.  every and seconds: see run_stream.
    """
    sinks.init_table(spark, ticks_dir, QUOTE_TICK_SCHEMA)
    sinks.init_table(spark, rejects_dir, QUOTE_REJECT_SCHEMA)
    base = ticks_dir.rstrip("/")
    one_log = F.lit(0).alias("log_partition")  # seqs count through all responses

    def write(batch: DataFrame, batch_id: int) -> None:
        spans = P.read_state(spark, f"{base}-spans", P.SPAN_SCHEMA, batch_id)
        ends = P.read_state(spark, f"{base}-ends", END_SCHEMA, batch_id)
        stored = (
            sinks.read_table(spark, ticks_dir, QUOTE_TICK_SCHEMA, batch_id)
            .select("seq", one_log)
            .unionByName(sinks.read_table(spark, rejects_dir, QUOTE_REJECT_SCHEMA, batch_id).select("seq", one_log))
        )
        fresh = P.unseen(batch.select("*", one_log), spans, stored, "seq").drop("log_partition")
        decoded = Q.decode_quotes(fresh, watchlist, log_partitions or 1).persist()
        try:
            ticks = Q.quotes_to_ticks(decoded)
            if log_partitions is None:
                own = symbol_partitions(watchlist).withColumnRenamed("symbol", "key")
                ticks = ticks.drop("log_partition").join(own, "key")
            placed = with_offsets(ticks, ends).select(*QUOTE_TICK_SCHEMA.fieldNames())
            sinks.write_batch(placed.sortWithinPartitions("log_partition", "log_offset"), ticks_dir, batch_id)
            sinks.write_batch(Q.quote_rejects(decoded), rejects_dir, batch_id)
            counts = ticks.groupBy("log_partition").agg(F.count("*").alias("next_offset"))
            ends_now = ends.unionByName(counts).groupBy("log_partition").agg(F.sum("next_offset").alias("next_offset"))
            P.write_state(ends_now, f"{base}-ends", batch_id)
            P.write_state(P.grown_spans(spans, decoded.select("seq", one_log), "seq"), f"{base}-spans", batch_id)
        finally:
            decoded.unpersist()

    run_stream(response_stream, checkpoint_dir, write, every=every, seconds=seconds)


def read_ticks(spark: SparkSession, ticks_dir: str) -> DataFrame:
    """The ticks of the log with their typed columns; read_log gives its records."""
    return sinks.read_table(spark, ticks_dir, QUOTE_TICK_SCHEMA).select(*schemas.QUOTE_TICK_COLUMNS)

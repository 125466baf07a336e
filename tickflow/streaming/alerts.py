"""Price alerts: follow the tick log and tell each time a watched symbol has moved by another share of its price.

A symbol's base is the price of its last alert, at first that of its first tick.  Every micro-batch goes on from the bases and the
stream times that the one before left, so the alerts do not depend on how the log is cut.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import decode as D
from tickflow.operators.lateness import mark_late
from tickflow.operators.positions import with_partition_state
from tickflow.operators.prices import of_watched, priced_ticks
from tickflow.sources import sinks
from tickflow.sources.tables import spread
from tickflow.streaming import progress as P
from tickflow.streaming.runner import run_stream
from tickflow.streaming.ticks import CLOCK_SCHEMA

#: Share of the base price that makes an alert.
MOVE = 0.02

#: Every new base; base_price, the base before it, is null for a symbol's first tick, which is no alert.
BASE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("base_price", T.DoubleType()),
    ]
)

HELD_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("base", T.DoubleType())])


def new_bases(ticks: DataFrame, bases: DataFrame, move: float = MOVE) -> DataFrame:
    """The ticks that set a new base price, with the base before; see BASE_SCHEMA.

    ticks: symbol, position, record_ts and price; bases: HELD_SCHEMA.  A symbol's ticks pass one task in log order, a batch at a
    time, of which it keeps only the base.
    """
    columns = BASE_SCHEMA.fieldNames()[:-1]

    def follow(batches):
        symbol = base = None
        for batch in batches:
            rows, before = [], []
            names, prices, held = (batch.column(name).to_pylist() for name in ("symbol", "price", "base"))
            for i, (name, price) in enumerate(zip(names, prices, strict=True)):
                if name != symbol:
                    symbol, base = name, held[i]
                if base is None or abs(price - base) >= move * base:
                    rows.append(i)
                    before.append(base)
                    base = price
            found = batch.select(columns).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(before, pa.float64())], [*columns, "base_price"])

    ordered = ticks.select(*columns).join(bases, "symbol", "left").repartition("symbol")
    return ordered.sortWithinPartitions("symbol", "log_offset", "log_partition").mapInArrow(follow, BASE_SCHEMA)


def price_move_alerts(
    spark: SparkSession,
    log_stream: DataFrame,
    watchlist: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    move: float = MOVE,
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Follow a streaming tick log and write every new base price to table_dir; read_alerts reads the alerts.

    Accepted ticks of watched symbols with a price above 0 count.  A log partition is to arrive in offset order: a record at or
    below the last offset read, such as a landed copy, changes nothing.  every and seconds: see run_stream.
    """
    base = table_dir.rstrip("/")
    clocks_dir, bases_dir = f"{base}-clocks", f"{base}-bases"
    sinks.init_table(spark, table_dir, BASE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        clocks = P.read_state(spark, clocks_dir, CLOCK_SCHEMA, batch_id)
        bases = P.read_state(spark, bases_dir, HELD_SCHEMA, batch_id)
        placed = with_partition_state(spread(batch), clocks.select("log_partition", "last_offset"))
        decoded = D.decode_tick_log(placed.where("last_offset is null or log_offset > last_offset").drop("last_offset")).persist()
        try:
            marked = mark_late(D.keyed_ticks(decoded), clocks=clocks)
            found = new_bases(of_watched(priced_ticks(marked), watchlist), bases, move)
            sinks.write_batch(found, table_dir, batch_id)

            written = sinks.read_table(spark, table_dir, BASE_SCHEMA).where(F.col(sinks.BATCH_COL) == batch_id)
            latest = written.groupBy("symbol").agg(F.max_by("price", F.struct("log_offset", "log_partition")).alias("base"))
            P.write_state(latest.unionByName(bases.join(latest, "symbol", "left_anti")), bases_dir, batch_id)
            keyed = D.keyed_ticks(decoded).select("log_partition", F.col("record_ts").alias("clock"))
            reached = clocks.select("log_partition", "clock").unionByName(keyed).groupBy("log_partition").agg(F.max("clock").alias("clock"))
            P.write_state(P.grown_spans(clocks, decoded).join(reached, "log_partition", "left"), clocks_dir, batch_id)
        finally:
            decoded.unpersist()

    run_stream(log_stream, checkpoint_dir, write, every=every, seconds=seconds)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per alert: its tick, the base price before it and the change in percent."""
    change = (F.col("price") - F.col("base_price")) / F.col("base_price") * 100
    found = sinks.read_table(spark, table_dir, BASE_SCHEMA).where("base_price is not null")
    return found.select("symbol", "log_partition", "log_offset", "record_ts", "base_price", "price", change.alias("change_pct"))

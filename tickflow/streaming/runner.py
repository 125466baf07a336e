"""Run a streaming query over what has landed, or go on as more lands.

With the same checkpoint a later run resumes where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_stream(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch,
    output_mode: str = "append",
    every: str | None = None,
    seconds: float | None = None,
) -> None:
    """Hand every micro-batch to write_batch(batch, batch_id).

    Without `every`, process what has landed and end.  With an interval such as "1 second", start one micro-batch per
    interval until the query is stopped; `seconds` bounds that run, which then ends after all that has landed.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    query = writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()
    try:
        if not query.awaitTermination(*([int(seconds)] if every and seconds else [])):
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()

"""Structured Streaming over a folder of landing transaction files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcraft.schemas import TXN_FEED_SCHEMA


def read_landing(spark: SparkSession, landing_dir: str, max_files: int = 4) -> DataFrame:
    """Landing files as a stream, oldest files first, at most ``max_files``
    files per micro-batch. No watermark: late lines are processed normally."""
    return (spark.readStream.schema(TXN_FEED_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(landing_dir))


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` per micro-batch with a checkpoint.

    ``available_now`` drains what has landed and stops; otherwise the query
    keeps running on ``processing_time`` until stopped.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "30 seconds"))
    return writer.start()

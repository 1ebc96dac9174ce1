"""Structured Streaming job that keeps an item table from a change feed.

New feed files are picked up by a file stream source; each micro-batch is
merged into the item table with ``ItemTable.apply`` inside ``foreachBatch``.
The stream's checkpoint records which files were processed, and the merge is
idempotent, so a restarted job neither loses nor re-counts messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.merge import ItemTable


def start_change_feed(spark: SparkSession, feed_dir: str, root: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, schema=None):
    """Start the stream from the Parquet files in ``feed_dir`` into the item table at ``root``."""
    schema = schema or spark.read.parquet(feed_dir).schema
    feed_path = feed_dir
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_path)
    table = ItemTable(spark, f"{root.rstrip('/')}/table")

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        table.apply(batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), table


def run_change_feed(spark: SparkSession, feed_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every feed file available now and return the item table."""
    query, table = start_change_feed(spark, feed_dir, root, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return table.read()

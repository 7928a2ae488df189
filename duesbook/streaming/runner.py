"""Running streaming queries to completion and keeping their results.

Jobs here run as ``availableNow`` micro-batch streams: each run processes every
file that arrived since the last run and stops, resuming from its checkpoint.
Windowed aggregations run in append mode: a window is delivered once, after the
watermark has passed it, and each micro-batch writes to its own folder
(``batch=<id>``, overwritten on a replay of the same batch, so a replay changes
nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.operators.prep import distinct_by
from duesbook.sources.tables import ALL_TABLES, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isDirectory(p)


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a table's Parquet files with its declared schema.

    A table stored as a folder is streamed file by file; a table stored as one
    file next to others is picked out of its parent folder by name.
    """
    reader = spark.readStream.schema(ALL_TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def unseen_requests(spark: SparkSession, batch: DataFrame, batch_id: int, stored: str) -> DataFrame:
    """The batch's requests, once each, without those that earlier batches stored.

    ``stored`` holds a folder per batch with ``request_id`` and ``received_at``.  Copies of a
    request share both, so only stored rows from the batch's span of arrival times are read;
    files may come in any order, however late.
    """
    fresh = distinct_by(batch, "request_id")
    span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    if span["first"] is None or not _is_dir(spark, stored):
        return fresh
    earlier = (spark.read.option("basePath", stored).schema("request_id long, received_at timestamp, batch int").parquet(stored)
               .where((F.col("batch") < batch_id) & F.col("received_at").between(span["first"], span["last"])))
    return fresh.join(earlier.select("request_id"), "request_id", "left_anti")


def run_available(query_builder) -> None:
    """Start a DataStreamWriter with the availableNow trigger and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_append(df: DataFrame, checkpoint: str, on_batch) -> tuple:
    """Run a windowed aggregation in append mode (each window delivered once, after the
    watermark passes it) through ``on_batch(rows, batch_id)``; returns the event-time
    watermarks (timestamps) that the last micro-batch and the last one with new rows ran
    with, each None if there was no such batch."""
    import datetime as dt

    q = (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()

    def latest(progress: list) -> dt.datetime | None:
        marks = [m for p in progress if (m := p.get("eventTime", {}).get("watermark"))]
        return dt.datetime.strptime(max(marks), "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc) if marks else None

    return latest(q.recentProgress), latest([p for p in q.recentProgress if p["numInputRows"]])

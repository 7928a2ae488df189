"""File and database sinks/sources for report and ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Timestamps keep microseconds and an explicit UTC offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON objects, one per line, with NULL fields written as null."""
    (df.write.option("ignoreNullFields", "false")
     .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON objects back with a declared schema (never an inferred one)."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int,
              lower_id: int, upper_id: int, properties: dict | None = None) -> DataFrame:
    """Parallel table import: ``num_partitions`` range scans on ``id``.

    Bounds only shape the splits; rows outside them still land in the first or
    last partition.
    """
    return spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                           numPartitions=num_partitions, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Export rows to a relational table, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)

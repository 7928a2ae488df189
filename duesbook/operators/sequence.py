"""Dense, repeatable numbering of rows in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.  Here
the rows are range-partitioned on the (unique) order key, sorted and checkpointed
with their place inside the partition, so every later use sees the same places.
Per-partition counts (one row per partition, a bound set by the partition count)
are prefix-summed and broadcast, and each row's number is its partition offset plus
its place.  The rows themselves are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[str | Column], out: str = "seq",
                start: Column | int = 1) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order`` (which must be unique)."""
    from duesbook.workspace import materialize

    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                         .withColumns({"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_off"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (base + F.col("_off") + F.col("_place")).cast("long"))
            .drop("_part", "_place", "_off"))

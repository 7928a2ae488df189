"""Previous and next row within a group, without putting a hot group in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one
task.  Here the rows are bucketed by (key, minute of the order timestamp): the
lag/lead runs inside each bucket, and the first (last) row of a bucket takes the
last (first) row of the neighbouring bucket from a per-(key, minute) aggregate,
which has at most one row per minute that the key was active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_UNIT = "minute"


def _neighbour(df: DataFrame, key: str, ts: str, tie: str, values: list[str], out: str,
               forward: bool) -> DataFrame:
    vals = F.struct(*[F.col(v).alias(v) for v in values])
    order = F.struct(F.col(ts).alias("t"), F.col(tie).alias("c"))
    rows = df.withColumn("_b", F.date_trunc(BUCKET_UNIT, F.col(ts)))
    inner = Window.partitionBy(key, "_b").orderBy(ts, tie)
    shift = F.lead if forward else F.lag
    rows = rows.withColumn("_in", shift(vals).over(inner))
    edge = F.min_by(vals, order) if forward else F.max_by(vals, order)
    ends = rows.groupBy(key, "_b").agg(edge.alias("_edge"))
    across = Window.partitionBy(key).orderBy("_b")
    ends = ends.select(key, "_b", shift("_edge").over(across).alias("_other"))
    return (rows.join(ends, [key, "_b"], "left")
            .withColumn(out, F.when(F.col("_in").isNull(), F.col("_other")).otherwise(F.col("_in")))
            .drop("_b", "_in", "_other"))


def previous_row(df: DataFrame, key: str, ts: str, tie: str, values: list[str], out: str) -> DataFrame:
    """Add ``out``: struct of ``values`` from the previous row of the same ``key`` in
    (``ts``, ``tie``) order, NULL for the first row.  (``ts``, ``tie``) must be unique."""
    return _neighbour(df, key, ts, tie, values, out, forward=False)


def next_row(df: DataFrame, key: str, ts: str, tie: str, values: list[str], out: str) -> DataFrame:
    """Add ``out``: struct of ``values`` from the next row of the same ``key``, NULL for the last."""
    return _neighbour(df, key, ts, tie, values, out, forward=True)


def count_earlier(df: DataFrame, key: str, ts: str, tie: str, counted: Column, out: str) -> DataFrame:
    """Add ``out``: how many earlier rows of the same ``key`` in (``ts``, ``tie``) order are ``counted``."""
    rows = df.withColumns({"_b": F.date_trunc(BUCKET_UNIT, F.col(ts)), "_one": F.when(counted, 1).otherwise(0)})
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(key, "_b").agg(F.sum("_one").alias("_n"))
              .select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inner = Window.partitionBy(key, "_b").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_in", F.coalesce(F.sum("_one").over(inner), F.lit(0))).join(counts, [key, "_b"]).withColumn(
        out, F.col("_before") + F.col("_in")).drop("_b", "_one", "_in", "_before")


def rank_rows(df: DataFrame, key: str, ts: str, tie: str, out: str) -> DataFrame:
    """Add ``out``: the row's place, from 1, among the rows of the same ``key`` in (``ts``, ``tie``) order."""
    return count_earlier(df, key, ts, tie, F.lit(True), out).withColumn(out, F.col(out) + 1)


def latest_until(rows: DataFrame, states: DataFrame, key: str, ts: str, since: str, rank: str,
                 out: str) -> DataFrame:
    """Add to ``rows`` the state of their ``key`` that held at ``ts``: of the states whose
    ``since`` is NULL or not later, the one with the highest ``rank``.

    ``out`` is a struct of the columns of ``states`` other than ``key``, NULL if none held
    yet; ``<out>_known`` tells whether the key has any state at all.  States carried over from
    earlier minutes come from one row per minute in which the key occurs, so the rows of a
    busy key are spread over as many tasks as those of a quiet one.
    """
    names = [rank, *[c for c in states.columns if c not in (key, rank)]]
    state = F.struct(*names)
    start = F.coalesce(F.date_trunc(BUCKET_UNIT, F.col(since)), F.lit("0001-01-01").cast("timestamp"))
    changes = (states.withColumn("_b", start).groupBy(key, "_b")
               .agg(F.collect_list(state).alias("_within"), F.max(state).alias("_last")))
    rows = rows.withColumn("_b", F.date_trunc(BUCKET_UNIT, F.col(ts)))
    minutes = rows.select(key, "_b").distinct().join(changes, [key, "_b"], "full")
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(key, "_b", "_within", F.max("_last").over(earlier).alias("_carried"),
                             F.max("_last").over(whole).isNotNull().alias(f"{out}_known"))
    reached = F.filter("_within", lambda s: s[since].isNull() | (s[since] <= F.col(ts)))
    return (rows.join(minutes, [key, "_b"])
            .withColumn(out, F.greatest(F.array_max(reached), F.col("_carried")))
            .drop("_b", "_within", "_carried"))

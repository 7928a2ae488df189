"""Previous/next-row helpers equal plain lag/lead, including across minute buckets."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from duesbook.operators.ordered import next_row, previous_row


def test_matches_lag_and_lead(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        key = 1 if i % 3 else i % 7          # key 1 is hot
        ts = base + dt.timedelta(seconds=(i * 37) % 5000)
        rows.append((key, ts, i, f"v{i}"))
    df = spark.createDataFrame(rows, "k long, ts timestamp, tie long, v string")
    w = Window.partitionBy("k").orderBy("ts", "tie")
    want = {r.tie: (r.p, r.n) for r in df.select("tie", F.lag("v").over(w).alias("p"),
                                                  F.lead("v").over(w).alias("n")).collect()}
    got = previous_row(df, "k", "ts", "tie", ["v"], "prev")
    got = next_row(got, "k", "ts", "tie", ["v"], "nxt")
    for r in got.collect():
        assert (r.prev.v if r.prev else None, r.nxt.v if r.nxt else None) == want[r.tie]

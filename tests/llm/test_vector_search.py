import math
import random

import numpy as np
from pyspark.sql import functions as F

from duesbook.llm import vector_search as V


def slow(rows, top):
    use = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
           if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (q, v) in enumerate(use):
        if q % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for m, (i, w) in enumerate(use)
                            if m != n and len(w) == len(v))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:top])]
    return sorted(out)


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(40)]) for i in range(300)]
    rows += rows[:12]  # repeated rows
    rows += [(10, rows[3][1]), (1000, None), (1010, [None] * 40), (1020, [float("nan")] * 40),
             (1030, [float("inf")] + [0.0] * 39), (1040, []), (None, rows[5][1]), (1050, [0.5, 0.5])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    exact = [(i, v and [x if x is None else single(x) for x in v]) for i, v in rows]
    for sizes in ({}, {"candidates_per_block": 50, "queries_per_block": 7}):
        got = V.top_matches(df, F.col("vec_id") % 10 == 0, 5, **sizes).collect()
        assert sorted(tuple(r) for r in got) == slow(exact, 5)


def single(x):
    return float(np.float32(x))


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in V.top_matches(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 128 * 256)]
    assert V.top_matches(df.where("false"), F.lit(True)).count() == 0

"""Exact top-k search by inner product over integer vectors, with branch and bound.

Queries and candidates are dealt into blocks, and every query block meets every
candidate block in one task.  There, candidates lie in columns, one per dimension.  Scores
grow by a block of dimensions at a time; what the remaining dimensions can still add is
bounded by the lengths of the two vectors in them (Cauchy-Schwarz), and candidates that can
no longer reach the k best are dropped before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duesbook.llm.common import read

TOP = 5
CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
DIMENSIONS_PER_STEP = 16


def quantized(vector: Column) -> Column:
    """floor(256 x) of every component; null for null vectors, nulls and non-finite values."""
    x = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * 256)))


def best_in_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all candidates that may be among the ``top`` best.

    ``columns`` is dimension by candidate; ``rest[s]`` holds the candidates' lengths in the
    dimensions from step ``s`` on.
    """
    alive, partial = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        stop = start + DIMENSIONS_PER_STEP
        block = columns[start:stop] if len(alive) == columns.shape[1] else columns[start:stop, alive]
        partial = partial + query[start:stop] @ block
        if len(alive) <= top or stop >= len(query):
            continue
        reach = np.sqrt(query[stop:] @ query[stop:]) * rest[step + 1][alive] * (1 + 1e-9)
        sure = np.partition(partial - reach, len(alive) - top)[len(alive) - top]
        keep = partial + reach >= sure
        alive, partial = alive[keep], partial[keep]
    return alive, partial


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP, id_column: str = "vec_id",
                vector: str = "embedding", candidates_per_block: int = CANDIDATES_PER_BLOCK,
                queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``top`` best candidates of every query row: query_id, rank, vec_id, score.

    Every row but the query's own is a candidate, rows that repeat an id included; ties go to
    the smaller id.  Unusable vectors and null ids take no part.  Vectors of another length
    than the query's never match it.  Scores are exact up to 2^53.
    """
    rows = vectors.select(F.col(id_column).alias("id"), quantized(F.col(vector)).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("q")).where("v is not null and id is not null")
    # Repeated rows are told apart by counting them, which gives the same answer on a rerun.
    rows = rows.groupBy("id", "v", "q").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.select("id", "v", "q", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("q").alias("q")).first()
    blocks, query_blocks = (max(1, -(-n // per)) for n, per in
                            ((counts.n, candidates_per_block), (counts.q, queries_per_block)))
    place = F.xxhash64("id", "copy", "v")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select(F.lit(False).alias("asks"), "id", "copy", "v", F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                             every(query_blocks).alias("asking"))
    queries = rows.where("q").select(F.lit(True).alias("asks"), "id", "copy", "v", every(blocks).alias("block"),
                                     F.pmod(place, F.lit(query_blocks)).cast("int").alias("asking"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        length = cell["v"].map(len)
        for n in length[cell["asks"]].unique():
            same = cell[length == n]
            asking, given = same[same["asks"]], same[~same["asks"]].sort_values(["id", "copy"])
            if not len(given):
                continue
            columns = np.array(given["v"].tolist(), dtype=float).T.copy()
            rest = [np.sqrt((columns[s:] ** 2).sum(axis=0)) for s in range(0, n, DIMENSIONS_PER_STEP)]
            ids, copies = given["id"].to_numpy(), given["copy"].to_numpy()
            for q, copy, v in zip(asking["id"], asking["copy"], asking["v"]):
                at, score = best_in_block(np.asarray(v, dtype=float), columns, rest, top + 1)
                own = (ids[at] == q) & (copies[at] == copy)
                own &= (columns[:, at] == np.asarray(v, dtype=float)[:, None]).all(axis=0)
                at, score = at[~own], score[~own]
                best = np.lexsort((ids[at], -score))[:top]
                out.append(pd.DataFrame({"query_id": q, "copy": copy, "v": [v] * len(best), "vec_id": ids[at[best]],
                                         "score": score[best].astype("int64")}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("query_id", "copy", "v", "vec_id", "score")})

    found = candidates.unionByName(queries).groupBy("block", "asking").applyInPandas(
        search, "query_id long, copy long, v array<long>, vec_id long, score long")
    order = Window.partitionBy("query_id", "copy", "v").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(read(spark, data_root, "embeddings"), F.col("vec_id") % 50 == 0)

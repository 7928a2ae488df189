"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints at most
``max_distance`` bits apart are linked, and linked fingerprints form one component.

The 64 bits are cut into blocks.  Two fingerprints within the distance agree on some
choice of blocks exactly, so the upper levels of the trie, where no bit may differ yet,
become a shuffle on those blocks.  Each task then holds whole sub-tries and walks pairs
of nodes downwards together, adding up differing bits and leaving every pair that is
over the budget.  A sub-trie reports one link per fingerprint, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duesbook.llm.common import read, row_key, utf8, whole_groups
from duesbook.operators.graph import component_labels
from duesbook.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BITS = 64
# Rows of one sub-trie above which it is split over several tasks.
SPLIT_ROWS = 20_000
# Node pairs expanded at once; more wait their turn, which bounds a task's memory.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), 65_536):
        part = [digest(joined[a:b], 42) for a, b in zip(starts[i:i + 65_536], ends[i:i + 65_536])]
        octets = np.array(part, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    bits = ones * 2 > len(ends)
    return int(np.packbits(bits).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     column: str = "text", out: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, of_text(utf8(column)))


def block_keys(n: int, max_distance: int) -> list[int]:
    """Bit masks of which any two close fingerprints agree on at least one.

    With ``m`` blocks, ``m - max_distance`` of them hold no differing bit.  More blocks
    mean longer keys but more copies of each fingerprint; the number is chosen by the
    expected work for ``n`` fingerprints.  Every choice finds the same links.
    """
    def work(m: int) -> float:
        copies, free = comb(m, max_distance), BITS * (m - max_distance) / m
        return copies * (8 + n / 2 ** free)

    blocks = min(range(max_distance + 1, max_distance + 6), key=work)
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(masks, blocks - max_distance)]


def close_pairs(values: np.ndarray, starts: np.ndarray, max_distance: int) -> Iterator[tuple]:
    """Index pairs at most ``max_distance`` bits apart within each group.

    ``values`` is sorted within groups, so each trie node is a range of it; ``starts``
    holds the groups' bounds.
    """
    n = len(values)
    zeros = np.zeros((BITS, n + 1), dtype=np.int32)
    for bit in range(BITS):
        np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1) ^ np.uint64(1), out=zeros[bit, 1:])
    lo, hi = starts[:-1], starts[1:]
    wide = hi - lo > 1
    todo = [(0, np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, wide])]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            todo.append((bit, pairs[:, PAIRS_AT_ONCE:]))
            pairs = pairs[:, :PAIRS_AT_ONCE]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if single.any():
            a, b = pairs[0, single], pairs[2, single]
            near = np.bitwise_count(values[a] ^ values[b]) <= max_distance
            yield a[near], b[near]
            pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if bit == BITS:  # only equal fingerprints are left in a node; they are linked in a row
            continue
        alo, ahi, blo, bhi, apart = pairs
        amid = alo + zeros[bit, ahi] - zeros[bit, alo]
        bmid = blo + zeros[bit, bhi] - zeros[bit, blo]
        other = alo != blo
        below = np.concatenate([
            np.stack([alo, amid, blo, bmid, apart]),
            np.stack([amid, ahi, bmid, bhi, apart]),
            np.stack([alo, amid, bmid, bhi, apart + 1]),
            np.stack([amid, ahi, blo, bmid, apart + 1])[:, other],
        ], axis=1)
        full = ((below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_distance)
                & ((below[0] != below[2]) | (below[1] - below[0] > 1)))
        todo.append((bit + 1, below[:, full]))


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; each set is named by its smallest index."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
                      split_rows: int = SPLIT_ROWS) -> DataFrame:
    """(a, b) links that connect exactly the fingerprints within reach of each other.

    ``fingerprints`` has one column of distinct values.  A sub-trie with more than
    ``split_rows`` rows is dealt over several tasks as pairs of its parts.
    """
    name = fingerprints.columns[0]
    masks = block_keys(fingerprints.count(), max_distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = fingerprints.select(
        F.col(name).alias("value"),
        F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "key"))
    crowded = materialize(keyed.groupBy("mask", "key").count().where(F.col("count") > split_rows)
                          .select("mask", "key", F.ceil(F.col("count") / split_rows).alias("parts")))
    n_crowded = crowded.count()
    if n_crowded:
        crowded = F.broadcast(crowded) if n_crowded < 100_000 else crowded
        part = F.pmod(F.xxhash64("value"), F.coalesce("parts", F.lit(1)))
        keyed = (keyed.join(crowded, ["mask", "key"], "left").withColumn("part", part)
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)))
                 .select("value", "mask", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    else:
        keyed = keyed.withColumns({"i": F.lit(0).cast("long"), "j": F.lit(0).cast("long")})
    keys = ["mask", "key", "i", "j"]

    def linked(table: pd.DataFrame) -> pd.DataFrame:
        values = table["value"].to_numpy().view(np.uint64)
        group = table.groupby(keys, sort=False).ngroup().to_numpy()
        order = np.lexsort((values, group))
        values, group = values[order], group[order]
        starts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(values)]))
        roots = np.arange(len(values))
        for a, b in close_pairs(values, starts, max_distance):
            roots = join_roots(roots, a, b)
        moved = np.flatnonzero(roots != np.arange(len(values)))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[roots[moved]].view(np.int64)})

    def by_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from whole_groups(batches, keys, 50_000, linked)

    return (keyed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(by_group, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's fingerprint and the smallest id reachable from it.

    Returns (``id_column``, row_key, fingerprint, component_id), one row per input row.
    Texts that are null or hold no words share fingerprint 0 and are linked like any
    other.  Repeated rows and ids stay as they are.  A null id never names a component
    that also has a real one.
    """
    rows = materialize(with_fingerprint(docs.select(id_column, "text"), shingle_words)
                       .select(id_column, row_key(id_column, "text").alias("row_key"), "fingerprint"))
    first = materialize(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    links = fingerprint_links(first.select("fingerprint"), max_distance)
    labels = component_labels(links).withColumnsRenamed({"node": "fingerprint", "label": "root"})
    rooted = (first.join(labels, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return rows.join(named, "fingerprint")


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest id."""
    found = near_duplicates(docs, **settings)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = kept.select(F.col("first.row_key").alias("key"))
    copies = Window.partitionBy("key").orderBy("key")
    return (docs.select(row_key("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("doc"))
            .join(kept, "key", "left_semi")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("doc.*"))


def document_components(spark: SparkSession, data_root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, data_root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

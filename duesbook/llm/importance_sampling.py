"""Draw the documents that look most like a target text collection.

Words and word pairs are hashed into buckets.  How much more frequent a bucket is in the
target than in the corpus gives its gain, and a document's weight is the mean gain of its
features.  Noise from the document's id turns weights into scores, so that taking the
highest scores draws without replacement, in proportion to the weights.

The draw needs the exact cutoff among all scores.  In every step each partition names the
median of its keys that are still in question, and the median of these medians, weighted by
how many keys each stands for, becomes the pivot.  At least a quarter of the keys lie on
either side of it, so every step discards that much, until the pivot is the cutoff itself.
Only the drawn documents are then sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read, utf8
from duesbook.operators.sequence import number_rows
from duesbook.workspace import new_output_dir

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Bytes of a text whose words are split at once, which bounds the memory of very long texts.
TEXT_PART = 1 << 20

# Letters in lower case, digits and all signs beyond ASCII belong to words; the rest parts them.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in order, a list per part of the text."""
    text = text.translate(_TO_WORDS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + TEXT_PART)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and of all pairs of neighbouring words joined by a space, part by part."""
    before: list[int] = []  # checksum of the word before, which the pair's checksum continues
    for words in word_parts(text):
        if words:
            single = list(map(crc32, words))
            seconds = [b" " + w for w in (words if before else words[1:])]
            pairs = list(map(crc32, seconds, before + single))
            before = single[-1:]
            yield tuple(np.array(found, dtype=np.int64) % buckets for found in (single, pairs))


def bucket_counts(texts: DataFrame, column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for found in feature_buckets(text, buckets):
                    total += np.bincount(np.concatenate(found), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    found = (texts.select(utf8(column).alias("text")).mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandfold log ratio of each bucket's smoothed frequency in target and corpus, floored."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Each row as struct ``doc`` with its n_words, n_features and weight."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = features = total = 0
            for single, pairs in feature_buckets(t, len(gains)):
                words += len(single)
                features += len(single) + len(pairs)
                total += int(gains[single].sum() + gains[pairs].sum())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select(F.struct(*docs.columns).alias("doc"), weigh(utf8(text)).alias("w")).select("doc", "w.*")


def id_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise, a thousandfold and floored, from the seed and the id; a null id reads as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def cutoff(keys: DataFrame, place: int) -> tuple | None:
    """The key at ``place`` (from 1) in ascending order of all columns; None if there are fewer.

    ``keys`` has columns of whole numbers without nulls, and rows differ from each other.  Every
    step reads the keys still in question again, so they should be stored.
    """
    names = keys.columns
    types = ", ".join(f"{c} long" for c in names)

    def medians(pivot: tuple | None):
        """Per partition: of the keys up to the pivot and of those beyond it, number and median."""
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = pd.concat([pd.DataFrame(columns=names, dtype="int64"), *batches])
            upper = np.zeros(len(held), dtype=bool)
            if pivot is not None:
                equal = np.ones(len(held), dtype=bool)
                for c, p in zip(names, pivot):
                    values = held[c].to_numpy()
                    upper |= equal & (values > p)
                    equal &= values == p
            for side in (False, True):
                part = held[upper == side]
                if len(part):
                    order = np.lexsort([part[c].to_numpy() for c in reversed(names)])
                    yield part.iloc[[order[(len(order) - 1) // 2]]].assign(beyond=side, n=len(part))
        return find

    def row(values: tuple) -> Column:
        return F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(names, values)])

    low = high = pivot = None  # the place searched for lies beyond low and not beyond high
    this = F.struct(*[F.col(c) for c in names])
    while True:
        left = keys
        if low is not None:
            left = left.where((F.col(names[0]) >= low[0]) & (this > row(low)))
        if high is not None:
            left = left.where((F.col(names[0]) <= high[0]) & (this <= row(high)))
        # One row or two per partition.
        found = left.mapInPandas(medians(pivot), f"{types}, beyond boolean, n long").toPandas()
        below = int(found.loc[~found["beyond"], "n"].sum())
        if pivot is None:
            if not 1 <= place <= below:
                return None
            side = found
        elif place == below:
            return pivot
        else:
            beyond = place > below
            if beyond:
                low, place = pivot, place - below
            else:
                high = pivot
            side = found[found["beyond"] == beyond]
        if side["n"].sum() == 1:
            return tuple(int(side.iloc[0][c]) for c in names)
        side = side.sort_values(names)
        weights = side["n"].cumsum()
        middle = side[weights * 2 >= weights.iloc[-1]].iloc[0]
        pivot = tuple(int(middle[c]) for c in names)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Score every document and rank the drawn ones.

    Returns (doc_id, n_features, weight, score, rank), one row per input row; rank is null for
    documents that were not drawn.  Drawn are ``percent`` of the documents that have at least
    ``least_words`` words, the highest scores, of equal scores the smaller ids; a null id comes
    first.  Null and empty texts have no features and weight 0.  Repeated rows count each.
    """
    gains = bucket_gains(bucket_counts(docs, buckets=buckets), bucket_counts(target, buckets=buckets))
    weighed = with_weights(docs.select("doc_id", "text"), gains).select(
        "doc.doc_id", "n_words", "n_features", "weight")
    # Ascending keys: the highest score first, then the smallest id, then any fixed order of repeated rows.
    # Stored in this order, keys that are no longer in question are skipped when read.
    least = F.lit(-2 ** 63).cast("long")
    keyed = weighed.withColumn("score", F.col("weight") + id_noise(F.col("doc_id"), seed)).withColumns(
        {"down": -F.col("score"), "id": F.coalesce(F.col("doc_id").cast("long"), least), "row": F.monotonically_increasing_id()})
    folder = new_output_dir(docs.sparkSession, "scored_documents")
    keyed.sortWithinPartitions("down").write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    open_rows = scored.where(F.col("n_words") >= least_words)
    last = cutoff(open_rows.select("down", "id", "row"), open_rows.count() * percent // 100)
    result = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select(*result, unranked)
    bound = F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(("down", "id", "row"), last)])
    drawn = (F.col("n_words") >= least_words) & (F.struct("down", "id", "row") <= bound)
    winners = number_rows(scored.where(drawn), ["down", "id", "row"], out="rank")
    return winners.select(*result, "rank").unionByName(scored.where(~drawn).select(*result, unranked))


def draw(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents, with all their columns; rows that share an id are drawn together."""
    drawn = resample(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")


def document_importance(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, with the rank of those drawn."""
    return resample(read(spark, data_root, "documents"), read(spark, data_root, "benchmark"))

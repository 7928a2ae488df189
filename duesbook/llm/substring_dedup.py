"""Removal of passages that stand in the corpus more than once, by suffix automata.

A passage is a window of ``WINDOW`` words.  Sending an automaton of every reference shard to
every task would read all documents once per shard, so shards are kept where they can match:
each window is filed under its smallest word 8-gram, which equal windows share, and the
windows of one place under one 8-gram form a stretch.  Stretches filed together make up one
reference shard; its suffix automaton counts how often each window occurs, and every word
that a repeated window covers goes.  8-grams that occur once are dropped beforehand.

An 8-gram with very many different surroundings would overfill its shard.  Its windows are
counted by hash instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read, row_key, utf8, whole_groups
from duesbook.workspace import materialize

WINDOW = 35
GRAM = 8
# Size of the broadcast filter of repeated 8-grams.  A fuller filter lets more through that
# the automata then turn down; it never loses a match.
FILTER_BITS = 26
MAX_SHARD = 2_000
MAX_BROADCAST_SHARDS = 1_000_000


def _stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and the 8-gram, first window and number of windows of each stretch."""
    words = np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)
    if len(words) < WINDOW:
        return words, *(np.zeros(0, dtype=np.int64) for _ in range(3))
    grams = np.zeros(len(words) - GRAM + 1, dtype=np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k:len(grams) + k]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # Smallest 8-gram of each window, the first of equal ones: its place rides in the low bits.
    low = np.uint64(0xFFFFFFFF)
    least, reach, span = grams & ~low | np.arange(len(grams), dtype=np.uint64), 1, WINDOW - GRAM + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return words, grams[at[first]].view(np.int64), first, np.diff(first, append=len(at))


def _filter_bits(grams: np.ndarray) -> np.ndarray:
    return grams.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def _repeated_grams(texts: DataFrame) -> np.ndarray:
    """Bit map of the 8-grams that are filed more than once."""
    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_stretches(t)[1] for t in batch["text"]]
            yield pd.DataFrame({"gram": np.concatenate([np.zeros(0, dtype=np.int64), *found])})

    repeated = (texts.select("text").mapInPandas(filed, "gram long").groupBy("gram").count().where("count > 1")
                .select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("bit")))
    rows = (repeated.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bits.view(np.uint64)


def repeated_windows(stretches: list[list[int]], copies: list[int], window: int = WINDOW) -> list[int]:
    """For each stretch a bit per word that a repeated window covers.

    One suffix automaton holds all stretches; a state's count is the number of places its
    sequences end at.
    """
    link, length, follow, count = [-1], [0], [{}], [0]
    ends: list[list[int]] = []
    for words, n in zip(stretches, copies):
        last, mine = 0, []
        for w in words:
            if w in follow[last]:
                q = follow[last][w]
                if length[q] == length[last] + 1:
                    last = q
                else:
                    last = _split(link, length, follow, count, last, w, q)
            else:
                new, p = len(link), last
                link.append(0), length.append(length[last] + 1), follow.append({}), count.append(0)
                while p >= 0 and w not in follow[p]:
                    follow[p][w] = new
                    p = link[p]
                if p >= 0:
                    q = follow[p][w]
                    link[new] = q if length[q] == length[p] + 1 else _split(link, length, follow, count, p, w, q)
                last = new
            count[last] += n
            mine.append(last)
        ends.append(mine)
    for s in sorted(range(1, len(link)), key=length.__getitem__, reverse=True):
        count[link[s]] += count[s]
    covered = []
    for mine in ends:
        bits = 0
        for i, s in enumerate(mine[window - 1:]):
            while length[link[s]] >= window:
                s = link[s]
            if count[s] > 1:
                bits |= ((1 << window) - 1) << i
        covered.append(bits)
    return covered


def _split(link, length, follow, count, p, w, q) -> int:
    """Give the shorter sequences of state ``q`` a state of their own."""
    new = len(link)
    link.append(link[q]), length.append(length[p] + 1), follow.append(dict(follow[q])), count.append(0)
    link[q] = new
    while p >= 0 and follow[p].get(w) == q:
        follow[p][w] = new
        p = link[p]
    return new


def _search_shards(shards: DataFrame) -> DataFrame:
    """(stretch, covered) of the stretches with repeated windows, by automaton."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, shard in rows.groupby("gram", sort=False):
            words = [np.frombuffer(w, np.uint32).tolist() for w in shard["words"]]
            found += zip(shard["stretch"], repeated_windows(words, shard["copies"].tolist()))
        return pd.DataFrame([f for f in found if f[1]], columns=["stretch", "covered"]).astype("int64")

    return shards.repartition("gram").sortWithinPartitions("gram").mapInPandas(
        lambda batches: whole_groups(batches, ["gram"], 2_000, search), "stretch long, covered long")


def _count_windows(stretches: DataFrame) -> DataFrame:
    """The same for stretches of crowded shards, by counting window hashes."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s, i, xxhash.xxh3_64_intdigest(w[4 * i:4 * (i + WINDOW)]) - (1 << 63), n)
                    for s, w, n in zip(batch["stretch"], batch["words"], batch["copies"])
                    for i in range(len(w) // 4 - WINDOW + 1)]
            yield pd.DataFrame(rows, columns=["stretch", "at", "window", "copies"]).astype("int64")

    rows = stretches.mapInPandas(windows, "stretch long, at long, window long, copies long")
    repeated = rows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    cover = F.expr(f"shiftleft({(1 << WINDOW) - 1}L, cast(at as int))")
    return rows.join(repeated, "window").groupBy("stretch").agg(F.bit_or(cover).alias("covered"))


def repeated_stretches(docs: DataFrame, max_shard: int = MAX_SHARD) -> DataFrame:
    """row_key and ``repeats``: (start, covered) pairs of the words to remove in each text."""
    texts = docs.select(row_key("doc_id", "text").alias("row_key"), utf8("text").alias("text"))
    known = _repeated_grams(texts)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, seen = [], set()
            for key, text in zip(batch["row_key"], batch["text"]):
                words, grams, first, windows = _stretches(text)
                bit = _filter_bits(grams)
                held = known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
                short = words.astype(np.uint32)
                for gram, start, n in zip(grams[held].tolist(), first[held].tolist(), windows[held].tolist()):
                    part = short[start:start + n + WINDOW - 1].tobytes()
                    stretch = xxhash.xxh3_64_intdigest(part) - (1 << 63)
                    rows.append((key, start, gram, stretch, n, None if stretch in seen else part))
                    seen.add(stretch)
            yield pd.DataFrame(rows, columns=["row_key", "start", "gram", "stretch", "windows", "words"])

    filed = materialize(texts.mapInPandas(
        file, "row_key long, start long, gram long, stretch long, windows long, words binary"))
    # Equal stretches are one entry with a count, however many texts hold them.
    entries = materialize(filed.groupBy("gram", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.max("windows").alias("windows")))
    shards = materialize(entries.groupBy("gram").agg(
        F.count(F.lit(1)).alias("size"), F.max("stretch").alias("stretch"), F.max("copies").alias("copies"),
        F.max("windows").alias("windows")).where("size > 1 or copies > 1"))
    # A shard of one stretch needs no search: all of it is repeated as often as it was filed.
    whole = shards.where("size = 1").select("stretch", F.expr(
        f"shiftleft(1L, cast(windows as int) + {WINDOW - 1}) - 1").alias("covered"))
    mixed = shards.where("size > 1").select("gram", (F.col("size") > max_shard).alias("crowded"))
    mixed = F.broadcast(mixed) if mixed.count() <= MAX_BROADCAST_SHARDS else mixed
    counted = entries.join(mixed, "gram").select("stretch", "copies")
    words = (filed.where("words is not null").join(mixed, "gram").groupBy("gram", "crowded", "stretch")
             .agg(F.first("words").alias("words")))
    stretches = materialize(words.join(counted, "stretch"))
    covered = (whole.unionByName(_search_shards(stretches.where("not crowded")))
               .unionByName(_count_windows(stretches.where("crowded"))))
    return (filed.select("row_key", "start", "stretch").join(covered, "stretch")
            .groupBy("row_key").agg(F.collect_set(F.struct("start", "covered")).alias("repeats")))


def kept_words(text: bytes, repeats) -> tuple[int, list[bytes]]:
    """Number of words, and those outside the repeated stretches."""
    words = text.split()
    if repeats is None or not len(repeats):
        return len(words), words
    gone = np.zeros(len(words) + 64, dtype=bool)
    for r in repeats:
        bits = np.array([r["covered"]], dtype="<i8").view(np.uint8)
        gone[r["start"]:r["start"] + 64] |= np.unpackbits(bits, bitorder="little").astype(bool)
    return len(words), [w for w, g in zip(words, gone.tolist()) if not g]


def remove_repeats(docs: DataFrame, max_shard: int = MAX_SHARD) -> DataFrame:
    """Each row as struct ``doc`` with ``n_words``, ``n_removed`` and ``kept``, the text left over.

    Kept words are joined by single spaces.  All occurrences of a repeated window go, also those
    within one text and in repeated rows.  Null texts have no words.
    """
    repeats = repeated_stretches(docs, max_shard)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [kept_words(t, r) for t, r in zip(texts, found)]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "n_removed": [n - len(k) for n, k in rows],
                             "kept": pd.Series([b" ".join(k).decode() for _, k in rows], dtype=object)})

    return (docs.select(row_key("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("doc"))
            .join(repeats, "row_key", "left")
            .select("doc", cut(utf8(F.col("doc.text")), F.col("repeats")).alias("cut")).select("doc", "cut.*"))


def document_repeats(spark: SparkSession, data_root: str) -> DataFrame:
    """How many words of every document are repeated elsewhere, and a checksum of the rest."""
    found = remove_repeats(read(spark, data_root, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

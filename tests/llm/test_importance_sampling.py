import hashlib
import math
import random
import re
import zlib

import pytest

from duesbook.llm import importance_sampling as S

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def slow_resample(docs, target):
    def counts(texts):
        total = [0] * 10_000
        for t in texts:
            for f in features(t)[1]:
                total[zlib.crc32(f.encode()) % 10_000] += 1
        return total

    s, t = counts(x for _, x in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000))))
             for a, b in zip(s, t)]
    rows, open_rows = [], []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10_000] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
        if n_words >= 20:
            open_rows.append(rows[-1])
    drawn = sorted(open_rows, key=lambda r: (-r[3], r[0] is not None, r[0] or 0))[:len(open_rows) * 25 // 100]
    for rank, row in enumerate(drawn, 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(2)
    vocab = [f"w{i}" for i in range(200)] + ["É", "naïve", "3.5", "don't", "Zwölf", "日本"]
    docs = [(i, " ".join(rng.choices(vocab, k=rng.choice([0, 3, 19, 20, 60, 300])))) for i in range(400)]
    docs += [(1000, None), (1001, "..."), (None, "no id " * 12), (7, docs[7][1]), (7, docs[7][1])]
    target = [" ".join(rng.choices(vocab[:40], k=50)) for _ in range(20)] + [None, ""]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(map(tuple, S.resample(df, goal).collect()), key=str)
    assert got == slow_resample(docs, target)
    kept = S.draw(df, goal)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in got if r[4]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    assert S.resample(none, some).count() == 0
    assert [r["rank"] for r in S.resample(some, none).collect()] == [None]


@pytest.mark.parametrize("parts", [1, 7])
def test_cutoff_finds_any_place(spark, parts):
    rng = random.Random(parts)
    keys = sorted({(rng.randint(-3, 3), rng.randint(0, 99)) for _ in range(150)})
    df = spark.createDataFrame(keys, "a long, b long").repartition(parts).cache()
    for place in (1, 2, len(keys) // 3, len(keys) - 1, len(keys)):
        assert S.cutoff(df, place) == keys[place - 1]
    assert S.cutoff(df, 0) is None and S.cutoff(df, len(keys) + 1) is None


def test_long_texts_are_read_in_parts(monkeypatch):
    text = ("Ein Wort, zwei Wörter! " * 50).encode()
    whole = [a for a in zip(*S.feature_buckets(text))]
    monkeypatch.setattr(S, "TEXT_PART", 16)
    parts = [a for a in zip(*S.feature_buckets(text))]
    for one, many in zip(whole, parts):
        assert sum(map(len, one)) == sum(map(len, many))
        assert [x for a in one for x in a] == [x for a in many for x in a]

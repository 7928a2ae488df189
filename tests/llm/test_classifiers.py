"""Held-out accuracy of the trained classifiers; insults and junk are made up for the tests."""

import random

from pyspark.sql import functions as F

from duesbook.llm import quality as Q
from duesbook.llm import toxicity as T

SYLLABLES = ["an", "the", "er", "in", "ou", "st", "re", "tion", "ed", "is"]


def prose(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def test_toxicity_on_texts_and_misspellings_never_seen():
    rng = random.Random(1)
    insults = ["bozzohead", "grumfool", "zilchbrain", "knavemuck"]

    def text(toxic, spell=lambda w: w):
        words = prose(rng, rng.randint(5, 400))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), spell(rng.choice(insults)))
        return " ".join(words).encode()

    labels = [i % 4 == 0 for i in range(600)]
    model = T.train([text(y) for y in labels], labels)

    def toxic(t):
        return T.most_toxic(model.word_scores(T.words_of(t)))[1] + model.bias > 0

    assert sum(toxic(text(y)) == y for y in labels[:300]) >= 285
    assert sum(toxic(text(True, lambda w: w[:5] + "0" + w[5:])) for _ in range(100)) >= 70


def test_toxicity_table(spark):
    rows = [(i, "nice words here" if i % 2 else "zilchbrain words here", "x") for i in range(60)]
    rows += [(60, None, None), (61, "", "x"), (None, "a", "x"), (3, "nice words here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = T.fit(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", T.toxicity_score(model).alias("score")).collect()}
    assert len(got) == 63 and got[60] == got[61]
    assert all(0 <= s <= 1 for s in got.values()) and min(got[i] for i in range(0, 60, 2)) > max(got[i] for i in range(1, 60, 2))
    assert docs.where("false").select(T.toxicity_score(T.fit(docs.where("false"), labels)).alias("s")).count() == 0


def test_quality_rejects_junk_and_leans_on_the_site(spark):
    rng = random.Random(2)

    def junk(n):
        return rng.choice([lambda: " ".join(w.upper() + "!!" for w in prose(rng, n)),
                           lambda: " | ".join(prose(rng, n)), lambda: " ".join(["the"] * n)])()

    rows, good = [], {}
    for i in range(800):
        good[i] = rng.random() > (0.6 if i % 5 == 0 else 0.1)
        n = rng.randint(20, 200)
        rows.append((i, " ".join(prose(rng, n)) + "." if good[i] else junk(n), f"site{i % 5}", "en", "x"))
    rows += [(900, None, None, None, None), (901, "", "site1", "en", "x"), (1, rows[1][1], "site1", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, site string")
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(0, 800, 2)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    scored = Q.score_quality(docs, labels, F.col("source"), F.col("lang")).select("doc.*", "quality", "section_share").collect()
    assert len(scored) == len(rows)
    held = [r for r in scored if r.doc_id < 800 and r.doc_id % 2]
    assert sum((r.quality >= 0.5) == good[r.doc_id] for r in held) >= 0.97 * len(held)
    share = {r.source: r.section_share for r in held}
    assert share["site0"] < min(share[f"site{k}"] for k in range(1, 5))
    kept = Q.keep_good(docs, labels)
    assert kept.columns == docs.columns and not kept.where("doc_id in (900, 901)").count()
    assert Q.keep_good(docs.where("false"), labels).count() == 0

import random
from collections import Counter

from duesbook.llm import substring_dedup as S


def slow(texts):
    """Count every window; drop the words of those that start twice."""
    docs = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(d[i:i + 35]) for d in docs for i in range(len(d) - 34))
    out = []
    for d in docs:
        gone = {j for i in range(len(d) - 34) if seen[tuple(d[i:i + 35])] > 1 for j in range(i, i + 35)}
        out.append((len(d), len(gone), b" ".join(w for j, w in enumerate(d) if j not in gone).decode()))
    return out


def corpus():
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    shared = [words(n) for n in (34, 35, 36, 60, 120)]
    texts = []
    for i in range(120):
        parts = words(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            s = list(rng.choice(shared))
            if rng.random() < 0.3:
                s[rng.randrange(len(s))] = "changed"
            parts += s + words(rng.randint(0, 50))
        texts.append(" ".join(parts))
    once = " ".join(words(90))
    return [*texts, texts[3], None, "", " \t\n", "É " * 34, "und " * 36, "ab " * 35, "x y " * 60, once, once + " " + once]


def test_matches_counting_all_windows(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for max_shard in (2_000, 3):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept)
               for r in S.remove_repeats(docs.repartition(3), max_shard).select("doc.doc_id", "n_words", "n_removed", "kept").collect()}
        assert [got[i] for i in range(len(texts))] == slow(texts)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"a{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "b c")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in S.remove_repeats(docs).collect()) == [(2, 0), (40, 40), (40, 40)]
    assert S.remove_repeats(docs.where("false")).count() == 0

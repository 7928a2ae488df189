import random

import numpy as np

from duesbook.llm import decontamination as D


def test_subsequence_length():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(1, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert D.common_subsequence(np.array(a), np.array(b)) == row[-1]


def test_leaks_and_paraphrases(spark):
    rng = random.Random(4)

    def words(n):
        return ["the" if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(n)]

    items = [words(rng.randint(15, 70)) for _ in range(30)]
    rows, truth = [], {}
    for i in range(400):
        text = words(rng.randint(0, 300))
        truth[i] = None
        if i % 5 == 0:
            truth[i] = i % 30
            leak = list(items[i % 30])
            if i % 2:
                leak[rng.randrange(len(leak) // 2)] = "other"
            at = rng.randint(0, len(text))
            text = [*text[:at], *leak, *text[at:]]
        rows.append((i, " ".join(text).title() + ".", "x"))
    rows += [(500, None, None), (501, "", "x"), (0, rows[0][1], "x"), (None, "the", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    for at_once in (2_000, 10):
        found = D.find_leaks(docs, bench, at_once)
        got = {r.doc_id: r.item_id for r in found.collect()}
        assert {i: got[i] for i in truth} == truth
    clean = D.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == 320 + 3
    assert D.drop_contaminated(docs, bench.where("false")).count() == len(rows)
    assert D.drop_contaminated(docs.where("false"), bench).count() == 0


def test_long_items_copied_word_for_word(spark):
    rng = random.Random(5)

    def words(n):
        return " ".join("the" if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(n))

    items = [words(n) for n in (200, 800) * 5]
    docs = spark.createDataFrame([(i, f"{words(100)} {items[i] if i < 10 else ''} {words(100)}") for i in range(60)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for at_once in (2_000, 20):
        got = {r.doc_id: r.item_id for r in D.find_leaks(docs, bench, at_once).collect()}
        assert got == {i: i if i < 10 else None for i in range(60)}


def test_item_that_a_third_of_the_texts_hold(spark):
    items = [" ".join(f"item{i}word{j}" for j in range(8 if i else 40)) for i in range(11)]
    rows = []
    for i in range(300):
        text = " ".join(f"own{i}word{j}" for j in range(30))
        if i % 3 == 0:
            beside = f"item{1 + i // 30}word{i % 8}"  # a rare word of another item
            text = f"{text} {beside} {items[0]} {beside} {text}"
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r.item_id for r in D.find_leaks(docs, bench).collect()}
    assert got == {i: 0 if i % 3 == 0 else None for i in range(300)}


def test_copy_with_any_one_word_changed(spark):
    item = [*(f"w{i}" for i in range(20)), "right"]
    rows = []
    for i in range(len(item)):
        words = [*item[:i], "other", *item[i + 1:]]
        rows.append((i, f"{' '.join(words[:-1])}. {words[-1]}."))
    rows.append((100, " ".join(item[:16])))  # neither almost whole nor with its answer
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, f"{' '.join(item[:-1])}. {item[-1]}.")], "item_id long, text string")
    got = {r.doc_id: r.item_id for r in D.find_leaks(docs, bench).collect()}
    assert got == {i: 7 for i in range(len(item))} | {100: None}

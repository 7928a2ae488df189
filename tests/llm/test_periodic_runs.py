import hashlib
import random

from duesbook.llm import periodic_runs as P


def slow_runs(words):
    """Every maximal stretch of every period, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(24, 3 * period) and (start, length) not in found:
                    found[start, length] = period
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def looping_text(rng):
    """Words with loops of several periods, side by side, nested and overlapping."""
    words = []
    for _ in range(rng.randint(1, 6)):
        block = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.3:
            block = block[:5] * rng.randint(2, 8) + block
        repeated = block * rng.randint(1, 9)
        words += repeated[:rng.randint(1, len(repeated))]
    return words


def test_runs_match_brute_force():
    rng = random.Random(4)
    total = 0
    for _ in range(1500):
        words = looping_text(rng)
        expected = slow_runs(words)
        assert P.text_runs([w.encode() for w in words]) == expected, words
        total += len(expected)
    assert total > 1000


def test_automaton_alone_finds_the_same_runs():
    rng = random.Random(9)
    for _ in range(300):
        words = looping_text(rng)
        assert P.runs_of([ord(w) for w in words]) == slow_runs(words)


def test_long_texts():
    words = [b"%d" % i for i in range(50_000)]
    assert P.text_runs(words) == []
    looped = words[:20_000] + words[100:10_100] * 3 + words[:50]
    assert P.text_runs(looped) == slow_long(looped, 10_000)
    assert P.text_runs([b"x"] * 30_000) == [(0, 30_000, 1)]


def slow_long(words, period):
    """The run of one known period around the middle of the text."""
    at = 25_000
    while words[at - 1] == words[at - 1 + period]:
        at -= 1
    end = at + period
    while end < len(words) and words[end] == words[end - period]:
        end += 1
    return [(at, end - at, period)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_and_collapse(spark):
    loop = " ".join(["one", "two", "É"] * 10)
    rows = [(1, f"start\t{loop} end", "a"), (2, None, "b"), (3, "", None), (4, " no loop\nhere ", "d"),
            (1, f"start\t{loop} end", "a"), (None, "x " * 24, "e"), (6, "x " * 23, "f"),
            (7, "a " * 30 + "b " * 30, "ties go to the first run")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, P.run_report(docs).collect()), key=str)
    none = (None, None, None, None)
    assert got == sorted([
        (1, 1, 1, 30, 3, 10_000, sha("1,30,3\n"), sha("start one two É end")),
        (1, 1, 1, 30, 3, 10_000, sha("1,30,3\n"), sha("start one two É end")),
        (2, 0, *none, sha(""), sha("")), (3, 0, *none, sha(""), sha("")),
        (4, 0, *none, sha(""), sha("no loop here")),
        (None, 1, 0, 24, 1, 24_000, sha("0,24,1\n"), sha("x")),
        (6, 0, *none, sha(""), sha(" ".join("x" * 23))),
        (7, 2, 0, 30, 1, 30_000, sha("0,30,1\n30,30,1\n"), sha("a b")),
    ], key=str)
    kept = {r.doc_id: r for r in P.collapse_repeats(docs).collect()}
    assert kept[1].text == "start one two É end" and kept[1].runs == "a"
    assert kept[4].text == " no loop\nhere " and kept[2].text is None
    assert P.run_report(docs.limit(0)).count() == 0

import random

import xxhash

from duesbook.llm import simhash_dedup as S


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows):
    """All pairs, then union by repeated relabelling."""
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(d, f"{prints[i]:016x}",
             min((e for (e, _), g in zip(rows, group) if g == group[i] and e is not None), default=None))
            for i, (d, _) in enumerate(rows)]


def test_components_match_all_pairs(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocab) for _ in range(rng.choice([1, 3, 5, 40, 400]))]
        rows.append((i * 7, " ".join(words)))
        if i % 3 == 0:
            for k in range(rng.randint(1, 4)):  # near copies: one word changed
                words = list(words)
                words[rng.randrange(len(words))] = "X"
                rows.append((1000 + i * 10 + k, "\t".join(words)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (7, "É a B c d"), (7, "É a B c d"), (None, "é a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in S.near_duplicates(docs).selectExpr(
        "doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id").collect()]
    assert sorted(got, key=str) == sorted(slow_components(rows), key=str)


def test_links_cover_dense_groups_that_are_split(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    values = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(400)}
    values |= {rng.getrandbits(64) for _ in range(200)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    plain = S.component_labels(S.fingerprint_links(df)).collect()
    split = S.component_labels(S.fingerprint_links(df, split_rows=20)).collect()
    assert sorted(plain) == sorted(split)
    mask = (1 << 64) - 1
    group = {v: v for v in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & mask).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    smallest = {}
    for k, g in group.items():
        smallest[g] = min(k, smallest.get(g, k))
    assert {(r.node, r.label) for r in plain} == {(k, smallest[g]) for k, g in group.items() if k != smallest[g]}


def test_keys_stay_complete_with_more_blocks():
    for n in (10, 10 ** 7, 10 ** 10):
        masks = S.block_keys(n, 4)
        rng = random.Random(n)
        for _ in range(300):
            differing = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(differing & m == 0 for m in masks)


def test_keep_one_of_each(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e", "x"), (2, "A b c d e", "y"), (3, "other words stand in this one", None),
         (3, "other words stand in this one", None), (None, "no id has this text at all", "z"), (4, None, "z")],
        "doc_id long, text string, key string")
    kept = S.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.key) for r in kept.collect()) == [(0, "z"), (1, "x"), (3, None), (4, "z")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.near_duplicates(docs).count() == 0
    assert S.keep_one_of_each(docs).count() == 0

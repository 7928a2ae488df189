"""Licence statements in texts, found through a positional index of rare words.

The index holds, for each licence template, the places of the two rarest words of the phrase it
cannot do without; rarity is measured on the texts themselves.  A text's rarest licence words are
looked up in it.  Where both words stand at the distance they have in the template, the template
is laid, its phrase is checked word for word, and the words that agree are weighed by rarity.
Everything runs as built-in SQL functions on one array of words per text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duesbook.llm.common import read

# Phrases that name a licence wherever they stand.
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


@dataclass(frozen=True)
class Template:
    """A licence statement; ``key`` is the part of it that must be there word for word."""

    label: str
    text: str
    key: str


GNU_NOTICE = "gnu general public license as published by the free software foundation either version"

# Sentences by which works state their licence, as words in lower case.
TEMPLATES = (
    Template("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("artistic-2.0", "under the terms of the artistic license 2 0", "artistic license 2"),
    Template("boost-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software",
             "may be used to endorse or promote products derived from this software"),
    Template("cc-by", "licensed under cc by 4 0", "cc by"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
             "creative commons attribution noncommercial"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
             "creative commons attribution sharealike"),
    Template("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work",
             "waived all copyright and related or neighboring rights"),
    Template("epl", "under the terms of the eclipse public license", "eclipse public license"),
    Template("gfdl", "under the terms of the gnu free documentation license", "gnu free documentation license"),
    Template("gpl-2", "this work is licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-2", f"under the terms of the {GNU_NOTICE} 2 of the license", f"{GNU_NOTICE} 2"),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3",
             "general public license version 3"),
    Template("gpl-3", f"under the terms of the {GNU_NOTICE} 3 of the license", f"{GNU_NOTICE} 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             "and or distribute this software for any purpose with or without fee"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software",
             "will the authors be held liable for any damages arising"),
)
LEAST_SHARE = 0.5  # of a template's weight that has to agree


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_rarity(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of the vocabulary, over all texts."""
    here = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counted = {r.word: r["count"] for r in
               texts.select(F.explode(F.concat(here, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()}
    n = counted.get("", 0)
    return {w: log((n + 1) / (counted.get(w, 0) + 1)) + 0.01 for w in vocabulary}


INDEX = ("array<struct<label: string, base: boolean, words: array<string>, weights: array<double>, key: array<string>, "
         "key_at: int, rarest: struct<word: string, at: int>, next: struct<word: string, at: int>>>")

STATED = "array<struct<label: string, base: boolean, starts: array<int>, share: double>>"


def _entry(label: str, text: str, key: str, base: bool, rarity: dict[str, float]) -> dict:
    """A template as an entry of the index, with the places of the two rarest words of its key phrase."""
    ws, ks = text.split(), key.split()
    key_at = next(j for j in range(len(ws)) if ws[j:j + len(ks)] == ks)
    rare = sorted(range(len(ks)), key=lambda j: -rarity[ks[j]])
    postings = [{"word": ks[j], "at": key_at + j} for j in (rare[0], rare[min(1, len(rare) - 1)])]
    whole = sum(rarity[w] for w in ws)
    return {"label": label, "base": base, "words": ws, "weights": [rarity[w] / whole for w in ws], "key": ks,
            "key_at": key_at, "rarest": postings[0], "next": postings[1]}


def _starts(t: Column) -> Column:
    """Where template ``t`` may start: both rare words stand at their distance, and the key phrase is whole."""
    def by(posting: Column) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == posting["word"]), lambda h: h["at"] - posting["at"])

    def key_stands(start: Column) -> Column:
        first = start + t["key_at"]
        return F.when(first >= 0, F.slice("words", first + 1, F.size(t["key"])) == t["key"]).otherwise(False)

    return F.filter(F.array_intersect(by(t["rarest"]), by(t["next"])), key_stands)


def _share(t: Column, start: Column) -> Column:
    """How much of the template's weight agrees with the words from ``start`` on."""
    agreeing = F.transform(t["words"], lambda w, j: F.when(F.get("words", start + j) == w, F.get(t["weights"], j)).otherwise(0.0))
    return F.aggregate(agreeing, F.lit(0.0), lambda a, b: a + b)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text") -> DataFrame:
    """Licence phrases and statements of every text, as one struct column ``found`` beside ``doc``.

    ``found`` holds n_words, n_base, first_word, last_word (of the base phrases, counting
    words from 0), base_labels, labels and score, the best template's share of agreement.
    Null texts read as empty; other columns are left alone.  The templates are one constant
    in the plan, which therefore stays the same however many there are.
    """
    texts = docs.select(words(F.col(text)).alias("words"))
    rarity = word_rarity(texts, sorted({w for t in [*BASE_PHRASES.values(), *(t.text for t in templates)] for w in t.split()}))
    index = [_entry(label, p, p, True, rarity) for label, p in BASE_PHRASES.items()]
    index += [_entry(t.label, t.text, t.key, False, rarity) for t in templates]
    rarest = sorted({t["rarest"]["word"] for t in index})
    looked_up = sorted({*rarest, *(t["next"]["word"] for t in index)})
    # Texts without any template's rarest word, nearly all of them, are done at this point.
    held = F.array_intersect("words", F.array(*map(F.lit, rarest)))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(*looked_up))
    found = (docs.select(F.struct(*docs.columns).alias("doc"), words(F.col(text)).alias("words"))
             .withColumn("held", held).withColumn("hits", F.when(F.size("held") > 0, hits)))
    candidates = F.filter(F.from_json(F.lit(json.dumps(index)), INDEX), lambda t: F.array_contains("held", t["rarest"]["word"]))
    found = found.withColumn("placed", F.when(F.col("hits").isNotNull(), F.transform(
        candidates, lambda t: F.struct(t.alias("t"), _starts(t).alias("starts")))))
    found = found.withColumn("stated", F.transform(F.filter("placed", lambda p: F.size(p["starts"]) > 0), lambda p: F.struct(
        p["t"]["label"].alias("label"), p["t"]["base"].alias("base"), p["starts"].alias("starts"),
        F.when(~p["t"]["base"], F.array_max(F.transform(p["starts"], lambda s: _share(p["t"], s)))).alias("share"))))
    found = found.select("doc", F.size("words").cast("long").alias("n_words"),
                         F.coalesce("stated", F.array().cast(STATED)).alias("stated"))

    base = F.filter("stated", lambda s: s["base"])
    at = F.flatten(F.transform(base, lambda s: s["starts"]))
    named = F.filter("stated", lambda s: s["base"] | (s["share"] >= LEAST_SHARE))

    def labels(statements: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(statements, lambda s: s["label"]))), ",")

    best = F.array_max(F.transform("stated", lambda s: F.coalesce(s["share"], F.lit(0.0))))
    return found.select("doc", F.struct(
        "n_words", F.size(at).cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"), labels(base).alias("base_labels"), labels(named).alias("labels"),
        F.least(F.coalesce(best, F.lit(0.0)), F.lit(1.0)).alias("score")).alias("found"))


def document_licenses(spark: SparkSession, data_root: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan_licenses(read(spark, data_root, "documents")).select("doc.doc_id", "found.*")

import re

from duesbook.llm import license_scan as L


def slow_base(text):
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, p in L.BASE_PHRASES.items() for i in range(len(ws))
              if ws[i:i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return (len(ws), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({b for _, b in places})))


TEXTS = [
    None, "", "  ", "no statement here at all", "cc by", "CC-BY cc_by cc by-nc 4.0", "Licensed under CC BY-NC 4.0.",
    "All rights reserved. all RIGHTS\nreserved and all rights", "É cc  by é", "ccby accby cc",
    "This work is licensed under the GNU General Public License, version 3.", "general public license",
    "Released under the MIT License.", "mit freundlichen Grüßen, mit license", "Licensed under the Apache License, Version 2.0.",
    "x " * 3000 + "all rights reserved " + "license " * 500, "all rights reserved all rights reserved",
]


def test_base_places_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in L.scan_licenses(docs).select("doc.doc_id", "doc.words", "found.*").collect()}
    for i, t in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == slow_base(t), t
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_statements_are_labelled(spark):
    filler = ["words of no licence stand here and there"] * 40
    cases = {"Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Released under the MIT License.": "mit",
             "Licensed under the Apache License, Version 2.0.": "apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3",
             "the mit met a license": ""}
    docs = spark.createDataFrame([(t,) for t in [*cases, *filler]], "text string")
    got = {r.text: r for r in L.scan_licenses(docs).select("doc.text", "found.*").collect()}
    for t, labels in cases.items():
        assert got[t].labels == labels
        assert (got[t].score > 0.9) == bool(labels)


def test_empty_table(spark):
    assert L.scan_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_name_of_a_licence_without_the_words_around_it(spark):
    plain = "Mozilla Public License, version 2.0"
    docs = spark.createDataFrame([(t,) for t in [plain, *["words of the text to read"] * 40]], "text string")
    got = {r.text: r.labels for r in L.scan_licenses(docs).select("doc.text", "found.labels").collect()}
    assert got[plain] == "mpl-2.0"


def test_licences_of_one_family_are_told_apart(spark):
    notice = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
    cases = {notice.format("General Public License", 2): "gpl,gpl-2", notice.format("General Public License", 3): "gpl,gpl-3",
             notice.format("Lesser General Public License", "2.1"): "gpl,lgpl",
             notice.format("Affero General Public License", 3): "agpl,gpl",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
             "nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
             "released under CC0 1.0 Universal": "cc0", "license version": ""}
    docs = spark.createDataFrame([(t,) for t in [*cases, *["words of the text to read"] * 40]], "text string")
    got = {r.text: r.labels for r in L.scan_licenses(docs).select("doc.text", "found.labels").collect()}
    assert {t: got[t] for t in cases} == cases


def test_plan_does_not_grow_with_the_templates(spark):
    """Made-up licences of forty words each."""
    many = tuple(L.Template(f"l{i}", " ".join(f"w{i}x{j}" for j in range(40)), f"w{i}x7 w{i}x8") for i in range(150))
    docs = spark.createDataFrame([(f"so {t.text} it is",) for t in many], "text string")
    got = L.scan_licenses(docs, many).select("doc.text", "found.labels", "found.score").collect()
    assert {r.text: r.labels for r in got} == {f"so {t.text} it is": t.label for t in many}
    assert min(r.score for r in got) > 0.999

"""Addresses, numbers and keys in these tests are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from duesbook.llm import personal_data as P


def plain_spans(text):
    """The four formats by their plain patterns."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub(r"[ -]", "", m[0])
        if 16 <= len(d) <= 19 and P.luhn(d):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.findall("[0-9]", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab@.+-_ (1299)é%", max_size=40))
def test_sure_spans_match_the_plain_patterns(text):
    assert P.sure_spans(text) == plain_spans(text)


def test_examples():
    text = "é a.b+c@mail.example.com 42.144.35.254 or 4041894974608795 +1 (988) 555-2485 or 999.1.1.1 4041894974608796"
    assert [k for k, _, _ in P.sure_spans(text)] == ["email", "ip", "card", "phone"]
    assert P.sure_spans(text) == plain_spans(text)
    assert P.redacted(text, P.sure_spans(text)).startswith("é <EMAIL> <IP> or <CARD> <PHONE> or 999")
    long = "1" * 200_000 + "@" + "a" * 200_000
    assert P.sure_spans(long) == []


def test_keys_are_added_and_plain_numbers_are_not(spark):
    key = "AKIASJDZWJNP6ZRYWK{:02d}"
    rows = [(i, f"some words here {key.format(i)} and more", "x") for i in range(40)]
    rows += [(100 + i, f"call password=b7db7aa4a5fcc78{i:03d} now", "x") for i in range(40)]
    rows += [(200 + i, f"on 2024-01-{i:02d} and 12345678{i} we met chapter-1{i} there", "x") for i in range(60)]
    rows += [(900, None, None), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    out = {r.doc_id: r for r in P.redact(docs).collect()}
    assert out[3].text == "some words here <SECRET> and more"
    assert out[103].text == "call password=<SECRET> now"
    assert all(out[r[0]].text == r[1] for r in rows if r[0] >= 200)


def test_empty_table(spark):
    assert P.redact(spark.createDataFrame([], "doc_id long, text string, n_chars long")).count() == 0

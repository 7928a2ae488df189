import random
import time
from itertools import product

import numpy as np

from duesbook.llm import html_text as H
from duesbook.llm.logistic import fit_logistic

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="page"><header><h2>Site</h2></header><nav><ul><li><a href="/a">One</a></li><li><a href='/b>'>Two</a></li></ul></nav>
<!-- <p>no</p> --><div class="ad">Buy this now.</div><div class="cookie-notice">We use cookies.</div>
<article><header><h1>A &lt;title&gt; &amp;amp;</h1></header><p><b>First   part.<br><p>Second <i>par</i>t, with 3 < 4.</p><p>To.</p>
<ul><li>item one</li><li>item two</li></ul><aside>See also</aside><p>The end of the text comes here.</p>
<section class="comments"><p>I liked this article, it was long.</p></section></article>
<form><p>Your mail address</p><input></form><footer>&copy; site</footer></body></html>"""
WANTED = ["A <title> &amp;", "First part.", "Second part, with 3 < 4.", "To.", "item one", "item two",
          "The end of the text comes here."]


def plain():
    return fit_logistic(np.zeros((0, H.N_FEATURES)), np.zeros(0))


def test_article_without_its_surroundings():
    assert H.main_text(PAGE, plain()) == "\n\n".join(WANTED)


def test_odd_pages():
    m = plain()
    assert H.main_text(None, m) == H.main_text("", m) == H.main_text("<p> \n </p>", m) == ""
    assert H.main_text("<article><p>cut of", m) == "cut of"
    assert H.main_text("<article>a<!-- open", m) == "a"
    assert H.main_text('<article>a <b "', m).startswith("a")
    many = "<article>" + "<p>x y.</p><div class=ad>b</div>" * 3000 + "</article>"
    assert H.main_text(many, m) == "\n\n".join(["x y."] * 3000)


def test_cut_has_the_least_cost():
    rng = random.Random(7)
    for _ in range(60):
        n = rng.randint(1, 8)
        costs = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i, i + 1, rng.uniform(0, 2)) for i in range(n - 1)]
        edges += [(a, b, rng.uniform(0, 1)) for a in range(n) for b in range(a + 2, n) if rng.random() < 0.3]

        def cost(labels):
            return (sum(max(c, 0) if not on else max(-c, 0) for c, on in zip(costs, labels))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        assert abs(cost(H.minimum_cut(costs, edges)) - min(map(cost, product([True, False], repeat=n)))) < 1e-9


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None)],
                                  "page_id long, url string, html string, text string")
    got = H.extract_text(pages).select("page.page_id", "text").collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, "\n\n".join(WANTED))] * 2 + [(2, "")]
    assert H.extract_text(pages.where("false")).count() == 0


def test_left_out_end_tags():
    def texts(html):
        return [b.text for b in H.read_blocks(html)]

    assert texts("<html><head><meta charset=utf-8><title>T</title><p>One.<p>Two.") == ["One.", "Two."]
    assert texts("<head><title>T</title>\nBare text.") == ["Bare text."]
    for name in ("button", "select", "object"):
        assert texts(f"<div><{name}>no</div><p>One.</p><{name}>no</{name}><p>Two.</p>") == ["One.", "Two."]
    assert texts("<button><div>no</div></button><select><option>no<option>no</select><p>One.</p>") == ["One."]


def test_article_in_wrappers_named_like_boilerplate():
    for name in ("site has-sidebar", "no-sidebar", "with-menu", "page sidebar"):
        page = f'<div class="{name}"><nav>Menu</nav><article><p>The text.</p></article><div class="sidebar">Side.</div></div>'
        assert H.main_text(page, plain()) == "The text."
    comments = '<article><p>The text.</p></article><div class="comments"><article><p>I liked it.</p></article></div>'
    assert H.main_text(comments, plain()) == "The text."


def texts(html):
    return [b.text for b in H.read_blocks(html)]


def test_stray_quotes_in_tags():
    assert texts("<p data-x=it's>Hello one</p><p>Second isn't here</p>") == ["Hello one", "Second isn't here"]
    assert texts('<p title="5" tall">Hello</p><p "x" \'>One</p>') == ["Hello", "One"]
    assert texts("""<p a = "x > y" b='"' c>One</p><a href=/b?c=d"e>Two</a>""") == ["One", "Two"]
    assert texts('<p title="never closed>One</p><p>Two</p>') == ["One", "Two"]


def test_broken_tags_are_read_in_one_go():
    start = time.process_time()
    for piece in ("<a ", "<object>", "<object></b>", "<button>x", "<p title=\"", "<p x='\">", "</", "<", "<!", "< a=' "):
        H.read_blocks("<p>One.</p>" + piece * (1_000_000 // len(piece)))
        H.read_blocks("<p>One.</p>" + piece * (1_000_000 // len(piece)) + "</object></button>")
    assert time.process_time() - start < 60
    assert texts("<p>One.</p>" + "<a " * 1_000) == ["One."]

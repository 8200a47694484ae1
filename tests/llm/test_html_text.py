"""Main text of pages. All pages are made up for the tests; some are broken on purpose."""

from __future__ import annotations

import random

from threadlens.llm.html_text import LEAST_PAGES, extract_main_text

SCHEMA = "page_id long, url string, html string, text string, host string"
WORDS = "amber basil cedar delta ember fjord grove haven islet jetty knoll ledge marsh north ocean prairie quarry ridge shoal tundra".split()


def sentence(seed: object) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=12)).capitalize() + "."


def texts(spark, pages: list[tuple]) -> dict:
    rows = spark.createDataFrame([(i, u, h, "t", "h") for i, u, h in pages], SCHEMA)
    got = extract_main_text(rows).collect()
    assert all(r.n_chars == len(r.text) for r in got)
    return {r.page_id: r.text for r in got}


def test_article_without_what_surrounds_it(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>if (a < b) document.write("</p><p>no");</script><style>p{}</style></head>
    <body class="page"><header><a href="/">Site</a></header><nav><ul><li>Home<li>About</ul></nav>
    <div class="cookie-notice">We use cookies</div><aside>Trending</aside>
    <article><header><h1>Caf&eacute; &amp; <i>bar</i></h1></header><p>One<br>two <b>bold<p>Three&nbsp;&#8211;   four
    <!-- <p>hidden</p> --><div class="ad-slot"><p>Buy</p></div><ul><li>x &lt; y<li>last</ul>
    <form action="/s"><label>Mail</label><input name="q"></form><section id="comments"><article>Nice post</article></section></article>
    <footer>&copy; me</footer></body>"""
    got = texts(spark, [(1, "https://a.example/x", page)])
    assert got[1] == "Café & bar\nOne two bold\nThree – four\nx < y\nlast"


def test_template_of_a_host_finds_the_article_and_its_fixed_texts(spark):
    def page(i: int, note: str) -> str:
        body = "".join(f"<div>{sentence((i, k))}</div>" for k in range(2 + i % 4))
        return f'<div id="top{i}">Site {sentence("menu")}</div><div id="story-{i}"><div>{note}</div>{body}</div><div id="end">Made by us</div>'

    n = LEAST_PAGES + 5
    many = [(i, f"http://Many.example/{i}", page(i, "Read this on our app")) for i in range(n)]
    few = [(100 + i, f"http://few.example/{i}", page(i, "Read this on our app")) for i in range(3)]
    copies = [(200 + i, f"http://copies.example/{i}", page(1, "Same")) for i in range(n)]
    got = texts(spark, many + few + copies)
    for i in range(n):
        assert got[i] == "\n".join(sentence((i, k)) for k in range(2 + i % 4))
        assert got[200 + i] == "\n".join(["Same", *(sentence((1, k)) for k in range(3))])
    assert got[101] == "\n".join(["Read this on our app", *(sentence((1, k)) for k in range(3))])


def test_odd_pages_have_a_defined_text(spark):
    long = "word " * 200_000
    pages = [
        (1, None, None), (2, "http://a.example", ""), (3, "no url", "plain text, no   markup"), (4, "http://a.example", "<p>a < b & c > d <"),
        (5, "http://a.example", '<div class="open>never closed</div>'), (6, "http://b.example", f"<article><p>{long}</p></article>"),
        (7, "http://a.example", "<nav>only a menu</nav>"), (7, "http://a.example", "<nav>only a menu</nav>"), (None, "http://c.example", "</p></div>\x00 é"),
    ]
    got = texts(spark, pages)
    assert (got[1], got[2], got[3], got[7]) == ("", "", "plain text, no markup", "")
    assert got[4] == "a < b & c > d <" and got[6] == long.strip() and "é" in got[None]
    assert texts(spark, []) == {}

"""Article text from made-up web pages."""

from beatflow.llm import html_extraction

FRAME = """<html><head><title>T{n}</title><script>if (a < b) "</p>";</script></head><body class="has-sidebar">
<header>Site name</header><nav><ul><li><a href=/>Home {n}</a></ul></nav><div class="cookie-notice">We use cookies {n}</div>
<article><header><h1>Head &amp; line {n}</h1></header><p>First  <b>bold</b>&nbsp;{n}<br>line<p>Second <a href=x>link</a><aside>Also {n}</aside>
<ul><li>one<li>two</ul><form>Sign up</form><div id="comments"><article>Nice {n}</article></div></article><footer>&copy; {n}</footer></body></html>"""
ARTICLE = "Head & line {n}\nFirst bold {n} line\nSecond link\none\ntwo"

PLAIN = """<body><div class=top><div><a href=a>Menu {n}</a></div><div><a href=b>More {n}</a></div></div><div>Buy our things today</div>
<div class=x><h2>Title {n}</h2><div>{words}</div></div><div>All rights reserved by us</div>"""


def _texts(spark, pages):
    table = spark.createDataFrame([(i, *p, "x", "y") for i, p in enumerate(pages)], "page_id long, url string, html string, host string, text string")
    rows = html_extraction.extract_text(table).collect()
    assert all(r.host == "x" for r in rows) and len(rows) == len(pages)
    return {r.page_id: r.text for r in rows}


def test_articles_of_many_hosts(spark):
    pages = [(f"https://Host{n % 3}.example/{n}", FRAME.format(n=n)) for n in range(9)] + [("http://lone.example", FRAME.format(n=9))]
    assert _texts(spark, pages) == {n: ARTICLE.format(n=n) for n in range(10)}


def test_frame_without_an_article_element(spark):
    words = [" ".join(f"word{n}x{i}" for i in range(40)) for n in range(6)]
    pages = [("//plain.example/a", PLAIN.format(n=n, words=w)) for n, w in enumerate(words)]
    assert _texts(spark, pages) == {n: f"Title {n}\n{w}" for n, w in enumerate(words)}


def test_odd_pages(spark):
    copies = ("http://copies.example", "<article><p>The same text</article>")
    pages = [(None, None), ("", ""), ("http://a.example", "no markup &lt;at all"), ("not a url", "<p>open <b>tags<i"), *[copies] * 4]
    pages += [("http://long.example", "<main>" + "long " * 200_000 + "</main>"), ("http://deep.example", "<div>" * 3000 + "deep")]
    texts = _texts(spark, pages)
    assert [texts[i] for i in range(3)] == ["", "", "no markup <at all"] and texts[3].startswith("open tags")
    assert {texts[i] for i in range(4, 8)} == {"The same text"}
    assert texts[8] == ("long " * 200_000).strip() and texts[9] == "deep"
    assert _texts(spark, []) == {}

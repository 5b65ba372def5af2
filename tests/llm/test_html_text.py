"""Main text of small made-up pages."""

from aeromov.llm.html_text import extract_text, text_blocks, text_under

WORDS = "Some words of an article that go on for a while."
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/x">Menu</a></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy</div><header>Top</header>
<div class="{kind}"><h1>Title &amp;&nbsp;more</h1><p>%s<br>New<b>est</b>  line &lt;b&gt; <script>no()</script><p>Last
one</div><div class="cookie-notice">Yes? <div>inner</div></div><section id="comments"><p>First! {kind}</section>
<footer>&copy; foot</footer></body></html>""" % WORDS
TEXT = f"Title & more {WORDS} Newest line <b> Last one"


def test_text_without_surroundings(spark):
    rows = [(1, "http://a.com/1", PAGE.replace("{kind}", "post-12")), (2, "http://A.com/2", PAGE.replace("{kind}", "post-7")),
            (3, "http://a.com/3", "<article><p>Other &eacute;<p>place</article>"), (4, None, None), (5, "http://b.com", ""),
            (6, "http://b.com", "plain text"), (6, "http://b.com", "plain text"), (None, "x", "<p>a < b &am"), (7, "http://c.com", "<p>" + "w " * 300_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(((r.page_id, r.text) for r in extract_text(pages).collect()), key=repr)
    expected = [(1, TEXT), (2, TEXT), (3, "Other é place"), (4, ""), (5, ""), (6, "plain text"), (6, "plain text"), (None, "a < b &am"), (7, ("w " * 300_000).strip())]
    assert got == sorted(expected, key=repr)
    assert extract_text(pages.limit(0)).count() == 0


def test_the_hosts_agreement_decides(spark):
    # one page's aside-like box is longer than its article, but the host's other pages know better
    page = "<div class='story'><p>{0}</p></div><div class='box'><p>{1}</p></div>"
    rows = [(i, "http://h.com/", page.format(WORDS * 5, "Box.")) for i in range(5)] + [(9, "http://h.com/", page.format("Short.", WORDS))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()}[9] == "Short."


def test_text_beside_the_largest_container_stays(spark):
    body = "<div class='body'><p>{0}</p></div>"
    article = f"<article><h1>Title {{1}}</h1><p>Opening {{1}}.</p>{body}</article><div class='box'>Box.</div>Powered by X"
    post = f"<div class='post'><h1>Title {{1}}</h1><section>Opening {{1}}.</section>{body}</div>"
    rows = [(i, f"http://{host}.com/", page.format(f"{WORDS} {i} " * 9, i)) for host, page in (("a", article), ("p", post)) for i in range(6)]
    # a template that few pages of the host use, and copies of one page
    rows += [(6, "http://a.com/", f"<div class='old'>Title 6</div><article>Opening 6.<div class='body'>{WORDS} 6</div></article>")]
    rows += [(7, "http://copies.com/", post.format(f"{WORDS} 7 " * 9, 7))] * 4
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = extract_text(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        times = 1 if r.page_id == 6 else 9
        assert r.text == f"Title {r.page_id} Opening {r.page_id}. " + " ".join([f"{WORDS} {r.page_id}"] * times)


def test_broken_markup():
    text = lambda page: text_under(text_blocks(page), None)
    assert text("<article><p>one<p>two</arti") == "one two"
    assert text('<article><p class="a>b">one</p><!-- never closed <p>x') == "one"
    assert text("<article><aside>x<p>y</article><p>after") == "after"
    assert text("<style>p{}</style>a<script>b") == "a"


def test_headings_and_data_attributes_stay():
    text = lambda page: text_under(text_blocks(page), None)
    assert text('<article><header class="entry-header"><h1>Title</h1></header><p data-id="share-3">One.</p></article>') == "Title One."
    assert text('<main><div class="page-header">Title</div><p data-class="ad">Two.</p><div id="share-3">Share</div></main>') == "Title Two."
    assert text('<div class="page-header">Site</div><p>Three.</p>') == "Three."

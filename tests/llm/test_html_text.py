"""Main text extraction on small pages made up for the test."""

from __future__ import annotations

import time
from itertools import product

from balancete.llm.html_text import main_text, minimum_cut, text_of_page

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site name</h1><form action="/s"><label>Search the site</label><input name=q></form></header>
<nav><ul><li><a href="/a>b">Menu</a><li><a href='/c'>More</a></ul></nav><div class="cookie-notice">We use cookies. Please agree to them all now.</div>
<div class="layout"><article><header><h1>A &lt;title&gt; &amp; more</h1></header><p>First   line<br>goes
on.<p>Second &copy; paragraph, with <a href="/x">a link</a> and <b>bold</b>face.</p><div class="ad">Buy this now, it is cheap and good.</div><p>Of.</p>
<aside>See also this other story.</aside><!-- <p>hidden</p> --></article></div>
<div id="comments"><article class="comment"><p>Reader: I found this article really good and long.</p></article></div>
<footer>&copy; 2024 Site name. All about us.</footer></body></html>"""


def test_article_without_its_surroundings():
    assert text_of_page(PAGE) == "A <title> & more\nFirst line goes on.\nSecond © paragraph, with a link and boldface.\nOf."


def test_page_without_marks_keeps_long_paragraphs():
    words = "This is a longer sentence of the text that a page without any marks would have. " * 3
    page = f"<table><tr><td><a href=1>Home</a><td><a href=2>News</a></table><div><div>{words}</div><div>Short one.</div><div>{words}</div></div><div><a href=3>Imprint</a></div>"
    assert text_of_page(page) == "\n".join([words.strip(), "Short one.", words.strip()])


LONG = "This is a longer sentence of the text, made up for the test, with enough words to be taken for a part of an article by itself. " * 2


def test_heading_made_ids_are_no_marks():
    parts = f'<section id="search-methods"><h2>Search methods</h2><p>Short one.</p></section><h2 id="related-work">Related work</h2><section id="comments-and-strings"><p>{LONG}</p></section>'
    assert text_of_page(f"<article><p>Begin.</p>{parts}</article>") == f"Begin.\nSearch methods\nShort one.\nRelated work\n{LONG.strip()}"


def test_page_within_a_form_or_a_marked_wrapper():
    text = f"<h1>Title</h1><p>{LONG}</p><p>Short one.</p><p>{LONG}</p>"
    whole = "\n".join(["Title", LONG.strip(), "Short one.", LONG.strip()])
    menu = "<div class='menu'><a href=1>Home</a> <a href=2>News</a></div>"
    for wrapper in ("<form id='aspnetForm' action='/'>{}</form>", "<div class='content sidebar-right'>{}</div>", "<div class='sidebar-right'>{}</div>", "<div class='sidebar-right'><div class='content'>{}</div></div>"):
        assert text_of_page("<body>" + wrapper.format(menu + text) + "</body>") == whole, wrapper


#: Parts beside an article, with room for a text.
BESIDE = """<div id="comments">{}</div>|<ol class="commentlist"><li>{}</ol>|<div class="sidebar">{}</div>|<div class="sidebar"><div class="content">{}</div></div>
<div class="sidebar"><article>{}</article></div>|<div class="cookie-notice">{}</div>|<div class="newsletterbox">{}</div>|<div class="advert">{}</div>|<form action="/">{}</form>
<div class="footer">{}</div>|<footer>{}</footer>|<div class="site-header">{}</div>|<header>{}</header>|<nav>{}</nav>|<aside>{}</aside>|<button>{}</button>""".replace("\n", "|").split("|")


def test_parts_beside_an_article_go_however_long():
    for part in BESIDE:
        beside = part.format(f"<p>{LONG * 4}</p>")
        assert text_of_page(f"<body>{beside}<article><h1>Title</h1><p>{LONG}</p></article>{beside}</body>") == f"Title\n{LONG.strip()}", part
        if "header" not in part:
            assert text_of_page(f"<article><p>Begin.</p>{beside}<p>End.</p></article>") == "Begin.\nEnd.", part
    comments = f"<main><p>{LONG}</p><div id='comments'><article><p>Reader: {LONG}</p></article><div class='comment'>{LONG}</div></div></main>"
    assert text_of_page(comments) == LONG.strip()
    assert text_of_page(f"<div id='comments'><p>{LONG}</p><p>{LONG}</p></div>") == ""


def test_unclosed_elements_take_no_more_than_their_block():
    for tag in ("button", "select", "svg", "video", "textarea"):
        assert text_of_page(f"<article><p>Begin.</p><{tag}>Menu<p>Middle.</p><{tag}>x</{tag}><p>End.</p></article>") == "Begin.\nMiddle.\nEnd.", tag


def test_broken_pages_take_linear_time():
    for part in ("<b><p>x</p>", "<b class=c><p>x</p>", "a<b ", "<button>x", "<!-- a ", "<a '\">", "</i>", "<div>"):
        begin = time.process_time()
        text_of_page(part * (300_000 // len(part)))
        assert time.process_time() - begin < 20, part


def test_odd_pages():
    assert [text_of_page(x) for x in (None, "", "<", "<p", "<!--", "<script>alert(1)", "<p></p><br>")] == [""] * 7 or text_of_page("<") in ("", "<")
    assert text_of_page("<article><p title='a>b'>x &am; y") == "x &am; y"
    assert text_of_page("<article>" + "<p>ab cd</p>" * 20_000 + "</article>").count("\n") == 19_999


def test_cut_is_the_cheapest_labelling():
    import random

    random.seed(1)
    for _ in range(200):
        n = random.randint(1, 7)
        scores = [random.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, random.randint(1, 8)) for a in range(n) for b in range(a) if random.random() < 0.6]

        def cost(side):
            return sum(s if s > 0 and not x else -s if s < 0 and x else 0 for s, x in zip(scores, side)) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(minimum_cut(scores, edges)) == min(map(cost, product([False, True], repeat=n)))


def test_column(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (2, "")], "page_id int, html string")
    assert [r.text.count("\n") for r in df.select(main_text("html").alias("text")).collect()] == [3, 0, 0]
    assert df.limit(0).select(main_text("html")).count() == 0

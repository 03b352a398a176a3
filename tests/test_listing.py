"""Listing links against Python's HTML parser, on the real listing pages and on a made-up odd page."""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

from balancete.session import read_table
from balancete.sources.listing import extract_listing_links, filter_listing, latest_archives, refresh_new_files


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.hrefs = []
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.in_script = True
        if tag == "a" and not self.in_script:
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script = False


def brute_links(pages):
    out = []
    for pid, url, html in pages:
        p = Anchors()
        p.feed(html)
        out += [(pid, h, urljoin(url, h)) for h in p.hrefs if h not in ("", "../", "./")]
    return sorted(out)


ODD = (99, "https://x.example/contabeis/2024/", (
    "<html><!-- <a href='old.zip'> --><A HREF='1T2024.ZIP'>a</A><a class=\"k\" href=\"2T2024.zip\">b</a>"
    "<script type='t'>var s=\"<a href='no.zip'>\";</script><a href=''>e</a><a href=\"/abs/3T2024.zip\">c</a>"
    "<a href=\"https://y.example/4T2024.zip\">d</a><a href=\"../\">up</a><a href='2T2024.zip'>dup</a>"
    "<a data-href='no.zip' title=\"a > b href='no.zip'\" href='./5T2024.zip'>e</a><a href='../2023/1T2023.zip'>f</a><a href='../../x/..'>g</a></html>"
))


def test_links_match_html_parser(spark, sf001):
    pages = [tuple(r) for r in read_table(spark, sf001, "listing_pages").select("page_id", "url", "html").collect()]
    pages.append(ODD)
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = sorted(tuple(r) for r in extract_listing_links(df).collect())
    assert got == brute_links(pages)


def test_classification_and_selection(spark, sf001):
    df = spark.createDataFrame([ODD], "page_id bigint, url string, html string")
    kinds = {r["file_name"]: (r["kind"], r["year"]) for r in filter_listing(df).collect()}
    assert kinds["1T2024.ZIP"] == ("archive", 2024) and kinds["3T2024.zip"] == ("archive", 2024)
    pages = read_table(spark, sf001, "listing_pages")
    top = latest_archives(pages, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    years = [(r["year"], r["file_name"]) for r in top]
    assert years == sorted(years, reverse=True)
    log = spark.createDataFrame([], "file_name string, fetched_at timestamp, outcome string, size_bytes bigint")
    every = refresh_new_files(pages, log).count()
    archives = filter_listing(pages).filter("kind = 'archive'").select("file_name").distinct().count()
    assert every == archives

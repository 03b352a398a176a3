"""Directory listing pages: link extraction, classification and file selection.

The input is a table of fetched pages (page_id, url, html). Links are pulled
out with native regular expressions after removing HTML comments and script
elements, so the work stays in the JVM and scales with the number of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# <a ... href="x"> or href='x', tag and attribute in any case; group 2 is the target. The attributes before it
# are passed whole, so neither data-href nor a '>' or href= inside a quoted value is mistaken for it.
_ANCHOR = (
    r"""(?is)<a(?:\s+(?!href[\s=])[^\s=>"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+)*+"""
    r"""\s+href\s*=\s*(["'])(.*?)\1"""
)
_COMMENT = r"(?s)<!--.*?-->"
_SCRIPT = r"(?is)<script\b.*?</script\s*>"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Registry listing pages live under this path segment.
REGISTRY_PATH = "/cadastros/"


def resolve_url(base, href):
    """Resolve a link against a page URL that ends in '/'; absolute links stay as written."""
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    return (
        F.when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .otherwise(_without_dots(F.concat(base, href)))
    )


def _without_dots(url):
    """The URL with the path segments '.' and '..' carried out; '..' never leaves the host."""
    parts = F.split(url, "/")
    up, here = F.lit(".."), F.lit(".")
    host, path = F.slice(parts, 1, 3), F.slice(parts, 4, F.greatest(F.size(parts) - 3, F.lit(0)))
    step = lambda done, p: (
        F.when(p == up, F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(p == here, done).otherwise(F.concat(done, F.array(p)))
    )
    walked = F.aggregate(path, F.array().cast("array<string>"), step)
    last = F.element_at(parts, -1)
    whole = F.concat(host, walked, F.when(last.isin("..", "."), F.array(F.lit(""))).otherwise(F.array().cast("array<string>")))
    return F.when(F.exists(path, lambda p: p.isin("..", ".")), F.array_join(whole, "/")).otherwise(url)


def extract_listing_links(pages: DataFrame) -> DataFrame:
    """Every anchor target of every page (comments and scripts ignored), with its resolved URL.

    Empty targets and exactly '../' or './' are dropped; duplicates within a page stay.
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("html"), _COMMENT, ""), _SCRIPT, "")
    links = pages.select("page_id", "url", F.explode(F.regexp_extract_all(clean, F.lit(_ANCHOR), 2)).alias("href"))
    links = links.filter((F.col("href") != "") & ~F.col("href").isin("../", "./"))
    return links.select("page_id", "href", resolve_url(F.col("url"), F.col("href")).alias("url"))


def filter_listing(pages: DataFrame) -> DataFrame:
    """Classify links: 'year' directories, quarterly 'archive' ZIPs on year pages, 'registry' files."""
    page_year = pages.select(
        F.col("page_id").alias("_pid"),
        F.col("url").alias("page_url"),
        F.regexp_extract("url", r"/(\d{4})/$", 1).alias("page_year"),
    )
    links = extract_listing_links(pages)
    j = links.join(page_year, links["page_id"] == page_year["_pid"])
    href = F.lower(F.col("href"))
    is_year = F.col("href").rlike(r"^\d{4}/$")
    is_archive = href.endswith(".zip") & (F.col("page_year") != "")
    is_registry = (href.endswith(".csv") | href.endswith(".txt") | href.endswith(".zip")) & F.col(
        "page_url"
    ).contains(REGISTRY_PATH)
    kind = F.when(is_year, "year").when(is_archive, "archive").when(is_registry, "registry")
    year = (
        F.when(is_year, F.substring("href", 1, 4))
        .when(is_archive, F.col("page_year"))
        .cast("int")
    )
    out = j.select(
        "page_id",
        "url",
        kind.alias("kind"),
        F.regexp_extract("url", r"([^/]*)$", 1).alias("file_name"),
        year.alias("year"),
    )
    out = out.filter(F.col("kind").isNotNull())
    return out.withColumn("year", F.when(F.col("kind") != "registry", F.col("year")))


def latest_archives(pages: DataFrame, n: int = 3) -> DataFrame:
    """The n most recent quarterly archives: year descending, then file name descending."""
    a = filter_listing(pages).filter(F.col("kind") == "archive")
    one = a.groupBy("url").agg(F.min(F.struct("year", "file_name")).alias("m"))
    one = one.select(F.col("m.year").alias("year"), F.col("m.file_name").alias("file_name"), "url")
    top = one.orderBy(F.desc("year"), F.desc("file_name"), F.asc("url")).limit(n)
    if top.isEmpty():
        raise ValueError("the listings publish no quarterly archive")
    w = Window.orderBy(F.desc("year"), F.desc("file_name"), F.asc("url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "year", "file_name", "url")


def latest_registry_files(pages: DataFrame) -> DataFrame:
    """Per registry page, the link with the greatest file name."""
    reg_pages = pages.filter(F.col("url").contains(REGISTRY_PATH)).select("page_id")
    links = filter_listing(pages).filter(F.col("kind") == "registry")
    best = links.groupBy("page_id").agg(F.max(F.struct("file_name", "url")).alias("m"))
    empty = reg_pages.join(best, "page_id", "left_anti")
    if not empty.isEmpty():
        ids = [r["page_id"] for r in empty.limit(10).collect()]
        raise ValueError(f"registry pages without registry links: {ids}")
    return best.select("page_id", F.col("m.file_name").alias("file_name"), F.col("m.url").alias("url"))


def refresh_new_files(pages: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Listed archives not yet fetched successfully (a failed fetch is retried), lowest URL per name."""
    a = filter_listing(pages).filter(F.col("kind") == "archive")
    ok = fetch_log.filter(F.col("outcome") == "ok").select("file_name").distinct()
    unseen = a.join(ok, "file_name", "left_anti")
    return unseen.groupBy("file_name").agg(F.min("url").alias("url"))

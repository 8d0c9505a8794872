"""Extraction jobs over stored pages: one parse per page, selectors per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.money import strip_ws
from quarry.functions.web import (count_literal, drop_fragment, link_allowed, parse_last_edited, query_param,
                                  url_host)
from quarry.operators.html import Field, extract_fields, path
from quarry.operators.membership import may_be_among
from quarry.operators.relational import page_budget
from quarry.plans.crawl import fetches, latest_per_url, successful
from quarry.session import work_dir
from quarry.sources.delimited import export_csv
from quarry.sources.feeds import write_json_lines, write_xml_feed
from quarry.sources.tables import materialize, scan_table

# ---------------------------------------------------------------- generic pages table

PAGE_FIELDS = (
    Field("title", path(("//", "title"))),
    Field("h1", path(("//", "h1"))),
    Field("ad", path(("//", "div", ("class", "ad")))),
    Field("nav_links", path(("//", "nav"), ("//", "a")), "attr:href", many=True),
)


def page_fields(pages: DataFrame) -> DataFrame:
    """First title, h1 and ad text and every navigation link target of each page."""
    return extract_fields(pages, "html", PAGE_FIELDS, keep=["page_id"])


def page_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    """Title, h1, ad text and navigation links of each stored page."""
    return page_fields(scan_table(spark, tables, "pages"))


def page_text(pages: DataFrame) -> DataFrame:
    """The source text of each page's first article element, tags and comments removed."""
    return extract_fields(pages, "html", (Field("text", path(("//", "article")), "raw"),), keep=["page_id"])


def page_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Article text of each stored page."""
    return page_text(scan_table(spark, tables, "pages"))


# ---------------------------------------------------------------- links

LINKS = Field("links", path(("//", ("a", "area"))), "attr:href", many=True, resolve_links=True)


def page_link_lists(crawl: DataFrame, where=None) -> DataFrame:
    """Per URL, the absolute link targets of its current page (fragments kept)."""
    pages = successful(crawl, where)
    ext = extract_fields(pages, "body", (LINKS,), keep=["url", "fetched_at", "fetch_id"], base_col="url")
    return latest_per_url(ext)


def page_links(crawl: DataFrame) -> DataFrame:
    """Every distinct (page, absolute link target) pair of the crawl store."""
    lists = page_link_lists(crawl)
    return lists.select(F.col("url").alias("src_url"), F.explode("links").alias("dst_url")).distinct()


def page_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """The crawl store's link graph."""
    return page_links(fetches(spark, tables))


def frontier_size_estimate(crawl: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct link targets per host (HyperLogLog++, well inside 5%)."""
    targets = page_link_lists(crawl).select(F.explode("links").alias("dst")) \
        .select(drop_fragment("dst").alias("dst"))
    with_host = targets.select("dst", url_host("dst").alias("host")).where(F.col("host") != "")
    return with_host.groupBy("host").agg(
        F.approx_count_distinct("dst", relative_error).cast("double").alias("targets"))


def frontier_size_estimate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct link targets per host."""
    return frontier_size_estimate(fetches(spark, tables))


# ---------------------------------------------------------------- wiki articles

WIKI_DOMAIN = "wiki.example.org"
WIKI_ARTICLE = r"wiki/((?!:).)*$"
WIKI_SEED = "https://wiki.example.org/wiki/Portal_Home"

WIKI_FIELDS = (
    Field("h1_text", path(("//", "h1"))),
    Field("h1_i_text", path(("//", "h1"), ("/", "i"))),
    Field("footer", path(("//", "li", ("id", "footer-info-lastmod")))),
)


def wiki_article_page(c="url"):
    """URL on the wiki host whose path is an article (no namespace colon)."""
    return link_allowed(c, WIKI_DOMAIN, WIKI_ARTICLE)


def wiki_raw_items(pages: DataFrame) -> DataFrame:
    """Unvalidated article items (url, title, footer) from already-chosen fetches."""
    ext = extract_fields(pages, "body", WIKI_FIELDS, keep=["url", "fetched_at", "fetch_id"])
    title = F.when(F.col("h1_text").isNull() | (F.col("h1_text") == ""), F.col("h1_i_text")) \
        .otherwise(F.col("h1_text"))
    return ext.select("url", "fetched_at", "fetch_id", title.alias("title"), F.col("footer").alias("last_updated"))


def validate_articles(items: DataFrame) -> DataFrame:
    """Drop items missing title, url or date, then parse the footer date (unparsable rows drop too)."""
    from quarry.operators.relational import require_fields

    kept, _ = require_fields(items, ["title", "url", "last_updated"])
    return kept.withColumn("last_updated", parse_last_edited("last_updated")) \
        .where(F.col("last_updated").isNotNull())


def wiki_article_feed(crawl: DataFrame) -> DataFrame:
    """Validated articles (title, url, last_updated) of the current wiki pages."""
    items = latest_per_url(wiki_raw_items(successful(crawl, wiki_article_page())))
    return validate_articles(items).select("title", "url", "last_updated")


def wiki_article_feed_job(spark: SparkSession, tables: str, xml_output: str | None = None,
                          json_output: str | None = None) -> DataFrame:
    """The validated article feed, appended to an XML feed and a JSON Lines feed (by default new ones)."""
    feed = materialize(wiki_article_feed(fetches(spark, tables)), "wiki-feed")
    write_xml_feed(feed, xml_output or work_dir(spark, "articles-xml"))
    write_json_lines(feed, json_output or work_dir(spark, "articles-json"))
    return feed


# ---------------------------------------------------------------- rfc documents, snippets, forms

RFC_PREFIX = "https://docs.example.net/rfc/"
RFC_FIELDS = (
    Field("number", path(("//", "span", ("class", "rfc-no")))),
    Field("title", path(("//", "meta", ("name", "DC.Title"))), "attr:content"),
    Field("date", path(("//", "span", ("class", "date")))),
    Field("description", path(("//", "meta", ("name", "DC.Description.Abstract"))), "attr:content"),
    Field("author", path(("//", "meta", ("name", "DC.Creator"))), "attr:content"),
    Field("company", path(("//", "span", ("class", "author-company")))),
    Field("address", path(("//", "span", ("class", "address")))),
    Field("text", path(("//", "div", ("class", "text"))), "raw"),
    Field("headings", path(("//", "span", ("class", "subheading"))), "text", many=True),
)


def _current_extract(crawl: DataFrame, where, fields) -> DataFrame:
    ext = extract_fields(successful(crawl, where), "body", fields, keep=["url", "fetched_at", "fetch_id"],
                         base_col="url")
    return latest_per_url(ext).drop("fetched_at", "fetch_id")


def rfc_documents(crawl: DataFrame) -> DataFrame:
    """Standards documents extracted from the current copies of their pages."""
    return _current_extract(crawl, F.col("url").startswith(RFC_PREFIX), RFC_FIELDS) \
        .select("url", *[f.name for f in RFC_FIELDS])


def rfc_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Standards documents of the crawl store."""
    return rfc_documents(fetches(spark, tables))


STORE_PREFIX = "https://stores.example.com/locations/"


def store_locations(crawl: DataFrame) -> DataFrame:
    """Every store address on store-locator pages with its 0-based position."""
    f = Field("addresses", path(("//", "span", ("class", "address"))), "own_text", many=True)
    cur = _current_extract(crawl, F.col("url").startswith(STORE_PREFIX), (f,))
    return cur.select("url", F.posexplode("addresses").alias("position", "address")) \
        .select("url", F.col("position").cast("int"), "address")


def store_locations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store addresses of the crawl store's locator pages."""
    return store_locations(fetches(spark, tables))


PROFILE_PREFIX = "https://people.example.org/profiles/"


def profile_text(crawl: DataFrame) -> DataFrame:
    """Profile text of each current member profile page."""
    f = Field("text", path(("//", "div", ("class", "profile-text"))))
    return _current_extract(crawl, F.col("url").startswith(PROFILE_PREFIX), (f,)).select("url", "text")


def profile_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Profile texts of the crawl store."""
    return profile_text(fetches(spark, tables))


FORM_PREFIX = "https://forms.example.org/reply?"


def form_replies(crawl: DataFrame) -> DataFrame:
    """Reply text of each current form-result page with its request parameters."""
    f = Field("reply", path(("//", "p", ("class", "reply"))))
    cur = _current_extract(crawl, F.col("url").startswith(FORM_PREFIX), (f,))
    return cur.select("url", query_param("url", "name").alias("name"), query_param("url", "quest").alias("quest"),
                      "reply")


def form_replies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Form replies of the crawl store."""
    return form_replies(fetches(spark, tables))


# ---------------------------------------------------------------- sitemaps

SITEMAP_TEMPLATE = "https://www.harborledger.example/sitemaps/article-{year}-{month}.xml"
SITEMAP_INDEX = "https://www.harborledger.example/sitemaps/index.xml"
SITEMAP_YEARS = (2011, 2020)


def sitemap_grid(spark: SparkSession, template: str = SITEMAP_TEMPLATE, years=SITEMAP_YEARS) -> DataFrame:
    """Every monthly sitemap URL of a year range (a year x month parameter grid)."""
    from quarry.operators.relational import parameter_grid

    y = spark.range(years[0], years[1] + 1).select(F.col("id").cast("string").alias("year"))
    m = spark.range(1, 13).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("month"))
    url = F.replace(F.replace(F.lit(template), F.lit("{year}"), F.col("year")), F.lit("{month}"), F.col("month"))
    return parameter_grid(y, m).select(url.alias("url"))


def sitemap_counts(spark: SparkSession, crawl: DataFrame) -> DataFrame:
    """Count of literal '<url>' entries in the current copy of each grid sitemap (zeros kept)."""
    grid = sitemap_grid(spark)
    # The grid is 12 rows per year, so broadcasting it is bounded by construction.
    pages = successful(crawl).join(F.broadcast(grid), "url", "left_semi")
    counted = pages.select("url", "fetched_at", "fetch_id", count_literal("body", "<url>").alias("count"))
    return latest_per_url(counted).select("url", "count")


def sitemap_counts_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Counts per grid sitemap, written as CSV ``url,count`` (to ``output``, or a new folder)."""
    return export_csv(sitemap_counts(spark, fetches(spark, tables)), output)


def _locs(pages: DataFrame, container: str) -> DataFrame:
    f = Field("locs", path(("//", container), ("/", "loc")), "string", many=True)
    ext = extract_fields(pages, "body", (f,), keep=["url", "fetched_at", "fetch_id"])
    return latest_per_url(ext).select("url", F.explode("locs").alias("loc")) \
        .select("url", strip_ws("loc").alias("loc"))


def sitemap_urls(crawl: DataFrame, index_url: str = SITEMAP_INDEX) -> DataFrame:
    """Page URLs listed by the sitemaps an index names, marked stored when a 200 fetch exists."""
    index = _locs(successful(crawl, F.col("url") == index_url), "sitemap").select(F.col("loc").alias("url")).distinct()
    maps = successful(crawl).join(index, "url", "left_semi")
    listed = _locs(maps, "url").select(F.col("url").alias("sitemap_url"), F.col("loc").alias("page_url")).distinct()
    stored = crawl.where(F.col("status") == 200).select(F.col("url").alias("page_url")).distinct() \
        .withColumn("stored", F.lit(True))
    return listed.join(stored, "page_url", "left").select(
        "sitemap_url", "page_url", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))


def sitemap_urls_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pages listed through the sitemap index."""
    return sitemap_urls(fetches(spark, tables))


# ---------------------------------------------------------------- link walks

def current_pages(crawl: DataFrame, where, fields=()) -> DataFrame:
    """Current copy of each page passing ``where``: its links (and ``fields``), one parse per fetch."""
    ext = extract_fields(successful(crawl, where), "body", tuple(fields) + (LINKS,),
                         keep=["url", "fetched_at", "fetch_id"], base_col="url")
    return latest_per_url(ext)


def link_graph(current: DataFrame, rules) -> DataFrame:
    """Edges (src, dst) from current pages to links allowed by any ``(domain, pattern)`` rule,
    fragments removed."""
    from functools import reduce

    edges = current.select(F.col("url").alias("src"), F.explode("links").alias("dst")) \
        .select("src", drop_fragment("dst").alias("dst"))
    allowed = reduce(lambda a, b: a | b, [link_allowed("dst", d, p) for d, p in rules])
    return edges.where(allowed).distinct()


def links_onward(crawl: DataFrame, domain: str, pattern: str):
    """A function from a crawl's level (column ``node``) to the allowed links of its pages.

    Only pages that may be on the level are parsed, so a short crawl of a large store parses few.
    """
    def onward(level: DataFrame) -> DataFrame:
        wanted = link_allowed("url", domain, pattern) & may_be_among("url", level, "node")
        return link_graph(current_pages(crawl, wanted), [(domain, pattern)])

    return onward


def _stored_nodes(crawl: DataFrame) -> DataFrame:
    return crawl.where(F.col("status") == 200).select(F.col("url").alias("node")).distinct()


def _walk(spark, edges, crawl, seeds, max_depth, stop_when, edges_ready=False, stored=None):
    from quarry.operators.graph import breadth_first

    stored = _stored_nodes(crawl) if stored is None else stored
    reached = breadth_first(seeds, edges, max_depth=max_depth, stop_when=stop_when, edges_ready=edges_ready)
    return reached.join(stored.withColumn("stored", F.lit(True)), "node", "left").select(
        F.col("node").alias("url"), "depth", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))


def reachable_pages(spark: SparkSession, crawl: DataFrame, seed: str = WIKI_SEED, max_depth: int | None = 3,
                    domain: str = WIKI_DOMAIN, pattern: str = WIKI_ARTICLE, stop_when=None) -> DataFrame:
    """Minimum link depth of every allowed URL reachable from ``seed`` (cycles end)."""
    seeds = spark.createDataFrame([(seed,)], "node string")
    return _walk(spark, links_onward(crawl, domain, pattern), crawl, seeds, max_depth, stop_when)


def reachable_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Wiki URLs within three links of the portal page."""
    return reachable_pages(spark, fetches(spark, tables))


WIKI_BUDGET = 10


def wiki_crawl(spark: SparkSession, crawl: DataFrame, seed: str = WIKI_SEED, budget: int = WIKI_BUDGET) -> DataFrame:
    """Articles of the ``budget`` stored pages closest to the seed (by depth, then URL).

    The walk stops as soon as a completed level holds ``budget`` stored pages: deeper pages can
    no longer enter the budget. Only pages that the walk reaches are parsed.
    """
    # The set of URLs with a stored page is read by every stop test, so it is computed once.
    stored = materialize(_stored_nodes(crawl), "stored-urls")

    def enough(reached: DataFrame) -> bool:
        return reached.join(stored, "node", "left_semi").limit(budget).count() >= budget

    seeds = spark.createDataFrame([(seed,)], "node string")
    reached = _walk(spark, links_onward(crawl, WIKI_DOMAIN, WIKI_ARTICLE), crawl, seeds, None, enough, stored=stored)
    # The budget is the feature: keep exactly the first pages in (depth, url) order.
    kept = materialize(page_budget(reached.where("stored"), budget).where(F.col("url") != seed), "budget")
    chosen = successful(crawl, wiki_article_page() & may_be_among("url", kept, "url"))
    items = latest_per_url(wiki_raw_items(chosen)).join(kept.select("url", "depth"), "url")
    return validate_articles(items).select("url", "depth", "title", "last_updated")


def wiki_crawl_job(spark: SparkSession, tables: str, xml_output: str | None = None) -> DataFrame:
    """The budgeted crawl's articles, appended to an XML feed (by default a new one)."""
    articles = materialize(wiki_crawl(spark, fetches(spark, tables)), "wiki-crawl")
    write_xml_feed(articles, xml_output or work_dir(spark, "crawl-xml"))
    return articles

"""Links to fetch next, dead links, the news crawl and user functions, on pages made up for the test."""

import datetime as dt
import random

from quarry.plans import history, hooks, links, pages
from quarry.plans.crawl import all_fetches
from quarry.plans.pages import page_links

A, B = "https://wiki.example.org/wiki/A", "https://wiki.example.org/wiki/B"
NEW = "https://wiki.example.org/wiki/New"


def store(spark, rows):
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, url, day + dt.timedelta(days=at), status, "text/html", body)
                                  for i, (url, at, status, body) in enumerate(rows)],
                                 "fetch_id long, url string, fetched_at timestamp_ntz, status int, content_type string, body string")


def page(*targets):
    return "<html><body>" + "".join(f'<a href="{t}">x</a>' for t in targets) + "</body></html>"


def test_frontier_and_dead_links(spark):
    gone, back = "https://wiki.example.org/wiki/Gone", "https://wiki.example.org/wiki/Back"
    crawl = store(spark, [
        (A, 1, 200, page("/wiki/New#one", "/wiki/New#two", "/wiki/Talk:New", gone + "#top", back, "https://other.example/x")),
        (B, 1, 200, page(NEW, gone)), (gone, 1, 200, page()), (gone, 2, 404, None), (back, 1, 500, None), (back, 2, 200, page())])
    assert [tuple(r) for r in links.crawl_frontier(crawl).collect()] == [(NEW, 2)]
    assert sorted(map(tuple, links.dead_links(crawl).collect())) == [(A, gone + "#top", 404), (B, gone, 404)]


def article(title, *targets):
    return f'''<html><head><meta name="description" content="d"/><meta itemprop="datePublished" content="2020-02-03T04:05Z"/>
<meta itemprop="author" content="Ann Lee, HL"/></head><body><h1>{title}</h1>
<section data-zone-label="bodyText"><div class="l-container">own <p> one </p>
 <p>two <b>bold</b></p></div></section>{page(*targets)}</body></html>'''


def periods_by_hand(fetched):
    """Periods of all links, from (url, time, id, links) of each fetch."""
    latest = {}
    for url, at, number, shown in sorted(fetched):
        latest.setdefault(url, {})[at] = set(shown)
    out = []
    for url, pages in latest.items():
        open_ = {}
        for at, shown in pages.items():
            out += [(url, x, open_.pop(x), at) for x in sorted(open_.keys() - shown)]
            open_.update({x: at for x in shown - open_.keys()})
        out += [(url, x, since, None) for x, since in open_.items()]
    return sorted(out, key=str)


def test_link_periods_equal_a_replay(spark):
    rng = random.Random(3)
    fetched = [(url, dt.datetime(2024, 1, rng.randint(1, 28)), number, rng.sample("uvwxyz", rng.randint(0, 5)))
               for number, url in enumerate("aabbbbcccccccccccc" * 4)]
    frame = spark.createDataFrame(fetched, "url string, fetched_at timestamp_ntz, fetch_id long, links array<string>")
    assert sorted(map(tuple, history.link_periods(frame).collect()), key=str) == periods_by_hand(fetched)


def test_open_periods_are_the_current_links(spark, sf001):
    now = history.link_history_job(spark, sf001).where("valid_to is null").select("src_url", "dst_url")
    links_now = page_links(all_fetches(spark, sf001))
    assert now.exceptAll(links_now).count() == 0 and links_now.exceptAll(now).count() == 0 and now.count() > 500


def test_only_pages_on_the_way_are_parsed(spark, monkeypatch):
    urls = [f"https://wiki.example.org/wiki/P{i}" for i in range(3000)]
    crawl = store(spark, [(url, 1, 200, page(f"/wiki/P{2 * i + 1}", f"/wiki/P{2 * i + 2}")) for i, url in enumerate(urls)])
    parsed = []

    def counted(crawl, where, fields=(), real=pages.current_pages):
        parsed.append(crawl.where(where).count())
        return real(crawl, where, fields)

    monkeypatch.setattr(pages, "current_pages", counted)
    got = pages.reachable_pages(spark, crawl, urls[0], 3).collect()
    assert sorted((r.url, r.depth) for r in got) == sorted((urls[i], (i + 1).bit_length() - 1) for i in range(15))
    assert 7 <= sum(parsed) < 7 + 3 * 30


def test_stages_run_by_priority_and_may_drop_rows(spark):
    items = spark.createDataFrame([("T", "u", " This page was last edited on 5 March 2021, at 07:04"), (None, "v", "x"), ("W", "w", "never")],
                                  "title string, url string, last_updated string")
    got = hooks.apply_stages(items, hooks.ARTICLE_STAGES).collect()
    assert [tuple(r) for r in got] == [("T", "u", dt.datetime(2021, 3, 5, 7, 4))]
    assert [r.last_updated for r in hooks.strip_footer(items).collect()][0] == "5 March 2021, at 07:04"


def test_callback_gives_any_number_of_records(spark):
    pages = spark.createDataFrame([("u", '<meta name="a" content="1"><meta property="b">'), ("v", "<p>none</p>")],
                                  "url string, body string")
    got = hooks.apply_callback(pages, hooks.meta_tags, hooks.META_SCHEMA).collect()
    assert sorted(map(tuple, got)) == [("u", "a", "1"), ("u", "b", None)]

"""URL rules against a plain match, and verdicts learned from templates."""

import re

import pytest

from gridfare.llm.jobs import URL_RULES
from gridfare.llm.url_filter import Rule, judge_urls


def plain(url):
    m = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [r for r in URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_made_up_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Org/x?y#z", "http://a.org", "x://com/fr/", "http://notexample.org/es/",
            "https://www.EXAMPLE.org/es/1/", "https://example.org/en/12", "a://b://c.com/de/", "http://É.com/de/é", "http://com/DE/"]
    df = spark.createDataFrame(list(enumerate(urls)) + [(4, urls[4])], "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    rows = judge_urls(df, URL_RULES).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or "allow")
    assert judge_urls(df.limit(0), URL_RULES).count() == 0


def test_learned_verdicts(spark):
    """Most tag pages of one host are blocked by a rule, so its other tag pages are too; articles stay."""
    urls = [f"http://shop.test/tag/bad{i}" for i in range(80)] + [f"http://shop.test/tag/other{i}" for i in range(10)]
    urls += [f"http://shop.test/article/ok{i}" for i in range(80)] + [f"http://shop.test/article/new{i}" for i in range(10)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("block", "shop.test", "/tag/bad"), Rule("allow", "shop.test", "/article/ok")]
    verdicts = {urls[r.page_id]: r.verdict for r in judge_urls(df, rules).collect()}
    assert {v for u, v in verdicts.items() if "/tag/" in u} == {"block"}
    assert {v for u, v in verdicts.items() if "/article/" in u} == {"allow"}


def test_small_folders_of_a_large_host(spark):
    """Each folder holds half a percent of its host's pages, and is judged by its own pages all the same."""
    urls = [f"http://big.test/{'bad' if f % 2 else 'good'}{f}/{'known' if i < 15 else 'new'}{i}" for f in range(200) for i in range(20)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("block" if f % 2 else "allow", "big.test", f"/{'bad' if f % 2 else 'good'}{f}/known") for f in range(200)]
    rows = judge_urls(df, rules).collect()
    assert len(rows) == len(urls)
    assert all(r.verdict == ("block" if r.path.startswith("/bad") else "allow") for r in rows)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_pages(spark, data_root, folder):
    df = spark.read.parquet(str(data_root / folder / "pages.parquet"))
    urls = {r.page_id: r.url for r in df.select("page_id", "url").collect()}
    for r in judge_urls(df, URL_RULES).collect():
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict)

"""URL rules against a plain loop over all rules."""

import random
import re

from aeromov.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/f", "block"), ("a.net", "", "allow"), (None, "/", "block"), ("", "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://WWW.Example.COM/en/1", "http://example.com/en", "http://example.com/en/?q=/x",
        "https://m.example.com/en/1#top", "http://xexample.com/en/1", "http://a.net", "http://b.a.net/es/1", "http://net/fr/1",
        "http://b.net/es/1", "http://b.net/ES/1", "http://com", "http://com?a=/en/", "http://" + "a." * 300 + "com/" + "x/" * 900]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    rest = re.split(r"[?#]", rest)[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_every_url_gets_its_longest_rule(spark):
    random.seed(1)
    made = ["http://" + ".".join(random.choices(["www", "example", "com", "net", "a"], k=random.randint(1, 4)))
            + "/".join(["", *random.choices(["en", "es", "fr", ""], k=random.randint(0, 3))]) for _ in range(300)]
    rows = [(i if i % 7 else None, url, "x") for i, url in enumerate(URLS + made)]
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted([(i, *plain(url)) for i, url, _ in rows * 2], key=repr)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules, default="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0

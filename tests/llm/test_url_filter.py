"""Address rules against a plain loop over all rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tarja.llm import url_filter


def plain_verdict(url, rules):
    after = (url or "").partition("://")[2]
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", after).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and host and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_rules_equal_a_plain_loop(spark, monkeypatch):
    rng = random.Random(4)
    labels, steps = ["a", "b", "É", "www", "x-1", ""], ["en", "de", "", "a.b", "fr"]
    hosts = [".".join(rng.choice(labels) for _ in range(rng.randint(1, 4))) for _ in range(80)]
    paths = ["".join("/" + rng.choice(steps) for _ in range(rng.randint(0, 3))) for _ in range(40)]
    rules = {(h, p): rng.choice(["allow", "block"]) for h, p in zip(hosts, paths * 2, strict=True) if h}
    urls = [None, "", "a/b", "://", "http://", "HTTP://A.B?x=://c", "http://b/en\nde/#x", "ftp://a.b:80/en/", "http://" + "a." * 500 + "b/" + "en/" * 500]
    urls += [f"http://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', '?q', '#top', '/'])}" for _ in range(600)]
    # Columns named like the results are replaced.
    pages = spark.createDataFrame([(i, u, "?", 5) for i, u in enumerate(urls)], "page_id long, url string, rule string, host int")
    listed = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()] + [(None, "/", "block")], "host string, path string, verdict string")
    flat = [(h, p, v) for (h, p), v in rules.items()]
    for at_once in (url_filter.RULES_AT_ONCE, 20):
        monkeypatch.setattr(url_filter, "RULES_AT_ONCE", at_once)
        found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judged(pages, listed).collect()}
        assert found == {i: plain_verdict(u, flat) for i, u in enumerate(urls)}


def test_cascade_makes_no_mistake_on_known_keys(spark):
    known = spark.range(30_000).select(F.col("id").cast("string").alias("key"))
    listed = known.where("key % 7 = 3")
    # A bound far too small makes the first filter let half of the other keys through.
    levels = url_filter.cascade(listed, known, 5000)
    assert len(levels) > 2
    wrong = known.where(url_filter.is_listed(F.col("key"), levels) != (F.col("key") % 7 == 3))
    assert wrong.count() == 0


def test_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    assert [tuple(r) for r in url_filter.judged(pages, rules, "block").collect()] == [(1, "http://a/b", "a", "/b", None, "block")]
    some = spark.createDataFrame([("a", "/", "block")], rules.schema)
    assert url_filter.judged(pages.limit(0), some).count() == 0

"""URL rules against a search over all rules, and host scores against a dense power iteration; all hosts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from rare_events.llm import url_trust
from rare_events.llm.scratch import Scratch

RULES = "host string, path string, verdict string"
LINKS = "from_host string, to_host string"


def test_longest_rule_wins(spark):
    rng = random.Random(2)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "com", "xa.com", "org", "a.org", ""]
    rules = [(rng.choice(hosts[:-1]), rng.choice(["/", "", "/x", "/x/y", "/é"]), rng.choice(["allow", "block"])) for _ in range(12)]
    urls = [None, "", "no scheme/x", "http://", "x://y://a.com/x"]
    urls += [f"HTTP://{rng.choice(hosts).upper()}{rng.choice(['', '/', '/x', '/x/yz', '/X', '/é?x=://a', '?/x', '#/x'])}" for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(5, urls[5])], "page_id long, url string").withColumns({"row": F.lit(0), "rule": F.lit("r"), "html": F.lit(None).cast("string")})
    got = url_trust.judge_urls(pages, spark.createDataFrame(rules, RULES), url_trust.host_links(pages)).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if host and f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        if fits:
            assert (r.rule, r.verdict) == (max(fits)[3], max(fits)[2])
        else:
            assert r.rule is None


def test_scores_equal_dense_iteration(spark):
    rng = random.Random(4)
    names = [f"h{i}" for i in range(12)]
    links = [(rng.choice(names), rng.choice(names + [""])) for _ in range(60)]
    seeds = [("h0", 3.0, 0.0), ("h1", 1.0, 1.0), ("h2", 0.0, 5.0)]
    got = {r.host: (r.trust, r.distrust) for r in url_trust.host_scores(
        spark.createDataFrame(links, LINKS), spark.createDataFrame(seeds, "host string, allowed double, blocked double"), Scratch(spark, "test"), passes=7).collect()}
    weights = np.zeros((12, 12))
    for a, b in links:
        if b and a != b:
            weights[names.index(a), names.index(b)] += 1
    for side, matrix in enumerate((weights, weights.T)):
        seed = np.zeros(12)
        for host, *amounts in seeds:
            seed[names.index(host)] = amounts[side]
        seed /= seed.sum()
        step = np.divide(matrix, matrix.sum(1, keepdims=True), out=np.zeros_like(matrix), where=matrix.sum(1, keepdims=True) > 0)
        score = seed
        for _ in range(7):
            score = 0.15 * seed + 0.85 * score @ step
        assert np.allclose([got.get(n, (0, 0))[side] for n in names], score)


def test_links_decide_hosts_without_a_rule(spark):
    pages = spark.createDataFrame([
        (1, "http://good.com/", '<a href="http://friend.org/x">'), (2, "http://bad.net/", None), (3, "http://friend.org/", ""),
        (4, "http://shill.org/", "<A HREF='https://BAD.net/y'> <a href=http://bad.net>"), (5, "http://unknown.org/", '<a href="/local">'),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("net", "", "block")], RULES)
    links = url_trust.host_links(pages)
    verdicts = {r.page_id: r.verdict for r in url_trust.judge_urls(pages, rules, links).collect()}
    assert verdicts == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow"}
    assert {r.verdict for r in url_trust.judge_urls(pages, rules.limit(0), links).collect()} == {"allow"}
    assert url_trust.judge_urls(pages.limit(0), rules, links).count() == 0

"""Which URLs to keep: filter rules first, and trust carried over links for hosts without a rule.

A rule is a host, a path prefix and a verdict (``allow`` or ``block``).  It fits the
host and all its subdomains, and of several that fit, the longest wins.

All other URLs are judged by their host.  Trust starts at the hosts with allowed
pages and flows along links; distrust starts at those with blocked pages and flows
against them, to the hosts that link there.  Both are personalised PageRanks over
the graph of hosts.  A host is blocked once distrust makes up ``threshold`` of what
reaches it.

Defined results: a URL that is null or has no ``://`` has an empty host and path; a
host that neither trust nor distrust reaches is allowed; of equally long rules, the
one with the longer host wins, then ``block``; without rules everything is allowed.
Rows are judged one by one, repeated ids included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rare_events.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*([^"'\s>]*://[^"'\s>]*)"""
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
DAMPING = 0.85
PASSES_PER_TABLE = 3


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Absolute links of all pages as ``from_host, to_host``, one row a link."""
    links = pages.select(host_of(F.col(url_col)).alias("from_host"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1))).alias("link"))
    return links.select("from_host", host_of(F.col("link")).alias("to_host"))


def _rule_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of every row of ``urls`` (``row, host, path``) that any fits: ``row, best``.

    A rule can only fit a URL whose last labels and first path letters equal it, so
    each URL looks up one key for every shape (labels, letters) that a rule has.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    labels, letters = F.size(F.split("rule_host", r"\.")), F.length("rule_path")
    shapes = sorted(tuple(r) for r in rules.select(labels, letters).distinct().collect())
    if not shapes:
        return urls.select("row", F.lit(None).cast("struct<rule:string,verdict:string>").alias("best")).where("false")
    keys = F.array(*[F.struct(F.substring_index("host", ".", -n).alias("host"), F.substring("path", 1, k).alias("path")) for n, k in shapes])
    keyed = urls.where("host <> ''").select("row", F.explode(F.array_distinct(keys)).alias("key"))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule).alias("letters"), F.length("rule_host").alias("host_letters"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))
    fits = keyed.join(rules, (F.col("key.host") == F.col("rule_host")) & (F.col("key.path") == F.col("rule_path")))
    return fits.groupBy("row").agg(F.max(rank).alias("best")).select("row", F.struct("best.rule", "best.verdict").alias("best"))


def host_scores(links: DataFrame, seeds: DataFrame, scratch: Scratch, passes: int = 12) -> DataFrame:
    """Trust and distrust of every host that either reaches: ``host, trust, distrust``.

    ``seeds`` gives the hosts' starting weights ``host, allowed, blocked``; each kind is scaled to sum to 1.
    """
    pairs = links.where("from_host <> to_host and from_host <> '' and to_host <> ''").groupBy("from_host", "to_host").agg(F.count(F.lit(1)).cast("double").alias("links"))
    ways = F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("from_host").alias("at"), F.col("to_host").alias("next")),
                             F.struct(F.lit("distrust").alias("kind"), F.col("to_host").alias("at"), F.col("from_host").alias("next"))))
    arcs = scratch.keep(pairs.select(ways.alias("way"), "links").select("way.*", "links"), "arcs")
    kinds = F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("allowed").alias("seed")), F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("seed"))))
    seeds = seeds.select("host", kinds.alias("s")).select("host", "s.*").where("seed > 0")
    totals = seeds.groupBy("kind").agg(F.sum("seed").alias("all"))
    parts = seeds.join(F.broadcast(totals), "kind").select("kind", F.col("host").alias("at"), (F.col("seed") / F.col("all")).alias("seed"), F.lit(0.0).alias("out"))
    # A host's links and seed never change, so they are summed once: what it keeps and how it divides.
    nodes = parts.unionByName(arcs.select("kind", "at", F.lit(0.0).alias("seed"), F.col("links").alias("out")))
    nodes = scratch.keep(nodes.groupBy("kind", "at").agg(F.sum("seed").alias("seed"), F.sum("out").alias("out")), "hosts")
    scores = nodes.select("kind", "at", F.col("seed").alias("score"))
    for i in range(1, passes + 1):
        sent = scores.join(nodes, ["kind", "at"]).where("out > 0 and score > 0").select("kind", "at", (F.col("score") / F.col("out")).alias("share"))
        got = arcs.join(sent, ["kind", "at"]).groupBy("kind", F.col("next").alias("at")).agg(F.sum(F.col("share") * F.col("links")).alias("got"))
        # A host without links of its own can still be reached, so it joins from either side.
        score = (1 - DAMPING) * F.coalesce("seed", F.lit(0.0)) + DAMPING * F.coalesce("got", F.lit(0.0))
        scores = nodes.join(got, ["kind", "at"], "full").select("kind", "at", score.alias("score"))
        if i % PASSES_PER_TABLE == 0:
            scores = scratch.keep(scores, "scores")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy(F.col("at").alias("host")).agg(of("trust"), of("distrust"))


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, threshold: float = 2 / 3, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per URL: its id, ``host``, ``path``, the winning ``rule`` or null, ``verdict``, and the host's ``trust`` and ``distrust``."""
    scratch = Scratch(urls.sparkSession, "url-trust")
    rows = urls.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rows = scratch.keep(rows.withColumn("row", F.monotonically_increasing_id()), "urls")
    ruled = scratch.keep(rows.join(_rule_matches(rows, rules), "row", "left"), "ruled")
    count = lambda verdict: F.count_if(F.col("best.verdict") == verdict).cast("double")
    seeds = ruled.where("best is not null").groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    scores = host_scores(links, seeds, scratch)
    suspicious = F.coalesce(F.col("distrust") >= threshold * (F.col("trust") + F.col("distrust")), F.lit(False)) & (F.col("distrust") > 0)
    by_host = F.when(suspicious, "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))

"""Allow or block pages by address rules and, where no rule fits, by link-graph trust.

Rules name a host and the start of a path. Hosts that a rule covers are seeds: those of
allow rules are trusted, those of block rules are not. Trust flows along host edges from the
trusted seeds (personalised PageRank). Distrust flows against them from the blocked seeds,
because a host that links to bad hosts is suspect, while being linked from one is not. A
host is blocked when its distrust passes its trust.

Host edges are the absolute links of the pages. A site whose pages link only within itself
would stay outside the graph, so a host is also tied to its parent domain, in both
directions, which carries trust between the hosts of one owner.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.session import scratch_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Chance to follow an edge instead of returning to the seeds, and the number of steps. What is
#: left to move after 12 steps is under 0.85**12, a seventh of the rank.
DAMPING = 0.85
STEPS = 12


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct, or NULL. The rule list is part of the plan."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct host edges ``src, dst``: absolute links between hosts, and parent domains both ways."""
    host = url_host(F.col("url"))
    parent = F.regexp_extract("src", r"(?s)\A[^.]*\.(.*\..*)\z", 1)
    links = pages.select(host.alias("src"), F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1)))).alias("to")).select(
            "src", F.translate(F.regexp_extract("to", r"//(.*)", 1), UPPER, LOWER).alias("dst"))
    domains = pages.select(host.alias("src")).distinct().select("src", parent.alias("dst"))
    both = links.unionByName(domains).unionByName(domains.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src <> '' and dst <> '' and src <> dst").distinct()


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host: ``host, trust, distrust``.

    ``seeds`` holds ``host, trusted, blocked``, the share of the host's pages that allow and
    block rules cover. Both walks run as one: a row's ``kind`` says which, and distrust
    follows the edges backwards. Ranks are checkpointed every few steps.
    """
    scratch_root(edges.sparkSession)
    moves = edges.select(F.lit("trust").alias("kind"), "src", "dst").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst")))
    degree = moves.groupBy("kind", "src").agg(F.count(F.lit(1)).alias("degree"))
    moves = moves.join(degree, ["kind", "src"]).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "blocked")).alias("kind", "start"))
    total = start.groupBy("kind").agg(F.sum("start").alias("total"))
    start = start.where("start > 0").join(F.broadcast(total), "kind").select(
        "kind", "host", (F.col("start") / F.col("total")).alias("start")).checkpoint()
    ranks = start.withColumnRenamed("start", "rank")
    back = start.select("kind", "host", (F.col("start") * (1 - DAMPING)).alias("rank"))
    for step in range(STEPS):
        moved = moves.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("rank") * DAMPING / F.col("degree")).alias("rank"))
        ranks = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % 4 == 3:
            ranks = ranks.checkpoint()
    return ranks.groupBy("host").agg(F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
                                     F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A verdict for every page: its longest fitting rule's, else its host's by link trust.

    ``pages`` holds ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id, host, path, rule, verdict, trust, distrust``. A host that no walk reaches,
    and a url without ``://``, is allowed. Repeated rows are each judged.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("fit.verdict") == "allow", 1.0).otherwise(0.0)).alias("trusted"),
        F.avg(F.when(F.col("fit.verdict") == "block", 1.0).otherwise(0.0)).alias("blocked"))
    ranks = propagate(host_edges(pages), seeds)
    scored = judged.join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every crawled page by the address rules and the link graph."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))

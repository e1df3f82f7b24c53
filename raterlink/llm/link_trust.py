"""URL filtering by host rules and by trust that flows over links.

Rules decide the pages they cover.  For the others the host decides: trust
flows from trusted hosts to those that they link to, distrust flows from blocked
hosts back to those that link to them (both personalised PageRank), and a host
with more distrust than trust is blocked.  Distrust is shared out among all that
link to a host, however many; exposure, the part of a host's own links that lead
to blocked hosts, is not, and tells whether a little distrust matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlink.config import discard, materialize


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that covers a page; null without one."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        covers = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(covers, rule.name).otherwise(name)
        verdict = F.when(covers, rule.verdict).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: how many links pages of one host have to another."""
    target = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    return (
        pages.select(F.col("host").alias("source"), target.alias("link"))
        .select("source", url_host(F.regexp_replace("link", "^//", "http://")).alias("target"))
        .where("source != target and source != '' and target != ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def spread_trust(
    links: DataFrame, seeds: DataFrame, iterations: int = 200, damping: float = 0.85, settled: float = 1e-4
) -> DataFrame:
    """``host, trust, distrust, exposure`` for every host that some reaches.

    ``seeds`` has ``host`` and ``verdict`` (allow or block).  Each host passes on
    ``damping`` of its score, shared out by number of links: trust along them,
    distrust against them.  A host without such links passes on nothing.
    Exposure also runs against the links, but each host takes the mean over its
    own links of ``damping`` of the targets' scores.  Scores only grow from one
    iteration to the next; they have settled once all of them together grow by less
    than ``settled``.
    """
    flow = lambda kind, giver, host, whole: F.struct(
        F.lit(kind).alias("kind"), F.col(giver).alias("giver"), F.col(host).alias("host"), F.col(whole).alias("whole"), "links"
    )
    flows = links.select(
        F.inline(
            F.array(
                flow("allow", "source", "target", "source"),
                flow("block", "target", "source", "target"),
                flow("expose", "target", "source", "source"),
            )
        )
    )
    wholes = flows.groupBy("kind", "whole").agg(F.sum("links").alias("all"))
    flows = materialize(
        flows.join(wholes, ["kind", "whole"]).select("kind", "giver", "host", (damping * F.col("links") / F.col("all")).alias("part")),
        "host_flows",
    )
    kinds = F.when(F.col("verdict") == "block", F.array(F.lit("block"), F.lit("expose"))).otherwise(F.array("verdict"))
    start = seeds.select(F.explode(kinds).alias("kind"), "host", F.lit(1 - damping).alias("score"))
    scores = start = materialize(start, "seeds")
    whole = 0.0
    for _ in range(iterations if not flows.isEmpty() else 0):
        passed = flows.join(scores.withColumnRenamed("host", "giver"), ["kind", "giver"])
        both = passed.select("kind", "host", (F.col("part") * F.col("score")).alias("score")).unionByName(start)
        old, scores = scores, materialize(both.groupBy("kind", "host").agg(F.sum("score").alias("score")), "trust")
        if old is not start:
            discard(old)
        before, whole = whole, scores.agg(F.sum("score")).first()[0] or 0.0
        if whole - before < settled:
            break
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(
        of("allow").alias("trust"), of("block").alias("distrust"), of("expose").alias("exposure")
    )


def judge_urls(pages: DataFrame, rules: list[Rule], least_distrust: float = 0.01) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    Seeds are the hosts most of whose pages a rule allows, or blocks.  Without a
    rule a page is blocked if its host's distrust exceeds its trust, and its
    distrust or its exposure exceeds ``least_distrust``; one link in twelve to a
    blocked host is enough exposure for the default.  A url that is null or has no ``://`` has an empty host
    and path, which no rule covers, and is allowed.
    """
    pages = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"rule": rule, "verdict": verdict})
    count = lambda verdict: F.count_if(F.col("verdict") == verdict)
    per_host = judged.groupBy("host").agg(
        F.count("*").alias("pages"), count("allow").alias("allowed"), count("block").alias("blocked")
    )
    seeds = per_host.select(
        "host", F.when(F.expr("2 * allowed > pages"), "allow").when(F.expr("2 * blocked > pages"), "block").alias("verdict")
    ).where("verdict is not null and host != ''")
    scores = spread_trust(host_links(pages), seeds)
    blocked = (F.col("distrust") > F.col("trust")) & (F.greatest("distrust", "exposure") > least_distrust)
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )

"""Judge URLs by rules first and by the link graph where no rule applies.

Hosts most of whose pages a rule allows are trusted seeds, hosts most of whose pages a
rule blocks are distrusted ones. Trust flows along links (personalised PageRank from the
trusted seeds): what trusted hosts link to is likely fine. Distrust flows against them:
who links to blocked hosts is likely part of the same scheme. A host is blocked when its
distrust outweighs its trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.operators.common import materialize

#: Share of a host's score that flows on.
DAMPING = 0.85
#: Scores flow until no host's changes by more than this share of it in STEPS steps.
TOLERANCE, STEPS = 0.001, 4
#: Distrust's share of all score above which a host is blocked.
BLOCKED = 0.5
LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'>\s]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule such as ``example.com/en/`` fits its host and all subdomains of it where the
    URL's path starts with the rule's.
    """

    def fits(rule: str) -> Column:
        own, _, start = rule.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")

    order = sorted(rules, key=len, reverse=True)
    pick = lambda value: F.coalesce(*(F.when(fits(r), value(r)) for r in order), F.lit(None).cast("string"))
    return pick(lambda r: r), pick(lambda r: rules[r])


def host_links(pages: DataFrame) -> DataFrame:
    """How many links lead from one host to another (source, target, n)."""
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    found = pages.where("host <> '' and html like '%//%'").select(F.col("host").alias("source"), target.alias("target"))
    return found.withColumn("target", lower_ascii(F.col("target"))).where("source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def flow_on(links: DataFrame, score: DataFrame, start: DataFrame) -> DataFrame:
    """The scores one step later; ``start`` is what the seeds get anew in each."""
    flow = links.join(score, links["source"] == score["host"]).select(F.col("target").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score"))
    return flow.union(start).groupBy("host").agg(F.sum("score").alias("score"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank (host, score) over ``links`` from ``seeds`` (host).

    ``links`` has source, target and share: the part of the source's score that the
    target gets. Every seed has the same weight, however many there are, so that trust and
    distrust compare. Every host that links reach gets a score.
    """
    start = materialize(seeds.select("host", F.lit(1 - DAMPING).alias("score")))
    score, moving = start, True
    while moving:
        before = score.select("host", F.col("score").alias("before"))
        for _ in range(STEPS):
            score = flow_on(links, score, start)
        score = materialize(score)
        change = F.col("score") - F.coalesce("before", F.lit(0.0))
        moving = not score.join(before, "host", "left").where(F.abs(change) > tolerance * F.col("score")).isEmpty()
    return score


def shares(links: DataFrame, source: str, target: str) -> DataFrame:
    """Each link's part of all links at its ``source`` end."""
    total = links.groupBy(source).agg(F.sum("n").alias("all"))
    return links.join(total, source).select(F.col(source).alias("source"), F.col(target).alias("target"), (F.col("n") / F.col("all")).alias("share"))


def judge(pages: DataFrame, rules: dict[str, str], blocked: float = BLOCKED) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of ``pages``.

    ``rules`` maps a host and path prefix to its verdict. Hosts that neither trust nor
    distrust reaches are allowed, and so are URLs without a host. ``distrust`` is the
    host's share of distrust, null where no score reaches it.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, ruling = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("page_id", "host", "path", rule.alias("rule"), ruling.alias("ruling"))
    of = lambda kind: F.count_if(F.col("ruling") == kind)
    counted = ruled.where("host <> ''").groupBy("host").agg(F.count("*").alias("n"), of("allow").alias("allow"), of("block").alias("block"))
    lean = F.when(2 * F.col("allow") > F.col("n"), "allow").when(2 * F.col("block") > F.col("n"), "block")
    seeds = materialize(counted.select("host", lean.alias("ruling")).where("ruling is not null"))
    links = materialize(host_links(parts))
    trust = propagate(shares(links, "source", "target"), seeds.where("ruling = 'allow'"))
    distrust = propagate(shares(links, "target", "source"), seeds.where("ruling = 'block'"))
    scored = reduce(DataFrame.union, [trust.select("host", "score", F.lit(0.0).alias("bad")), distrust.select("host", "score", F.col("score").alias("bad"))])
    hosts = scored.groupBy("host").agg((F.sum("bad") / F.sum("score")).alias("distrust"))
    verdict = F.coalesce("ruling", F.when(F.col("distrust") > blocked, "block").otherwise("allow"))
    return ruled.join(hosts, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "distrust")

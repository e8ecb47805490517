"""Which pages to use, by URL rules and by how trust and distrust travel over links between hosts.

Rules decide the pages they fit. All other pages go by their host: hosts with
allowed pages are trusted and pass trust on to the hosts they link to; hosts with
blocked pages are distrusted, and so are hosts that link to them. Built from
DataFrame functions only.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_root, materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""
ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: str) -> tuple[Column, Column]:
    """A URL's host, A-Z lower-cased, and path; both empty if it is NULL or has no ``://``."""
    return (F.coalesce(_lower(F.regexp_extract(url, URL, 1)), F.lit("")),
            F.coalesce(F.regexp_extract(url, URL, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, written ``host/path``, that fits; NULL if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        own, slash, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``(source, target, weight)``: links between different hosts.

    Weight is the number of linking pages. A host and the domain above it, down to
    two labels, answer for each other, which counts as one link each way.
    """
    linked = pages.select(F.col(host).alias("source"), F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(html, F.lit(LINKED_HOST), F.lit(1)), _lower))).alias("target"))
    counted = linked.groupBy("source", "target").agg(F.count("*").alias("weight"))
    named = pages.select(F.col(host).alias("source")).union(counted.select("target")).distinct()
    labels = F.split("source", r"\.")
    above = (named.where(F.size(labels) > 2)
             .select("source", F.array_join(F.slice(labels, 2, F.size(labels)), ".").alias("target"), F.lit(1).alias("weight")))
    return (counted.union(above).union(above.select("target", "source", "weight"))
            .where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.sum("weight").cast("double").alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame, fading: float = 0.5, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank of seed scores: ``(host, trust, distrust)`` for every host that either reaches.

    ``seeds`` holds ``host``, ``trust`` and ``distrust``. Trust follows links,
    distrust goes against them; at each step a host passes on ``fading`` of its
    score, divided by weight. Steps end when less than ``tolerance`` of the
    seeds' score is still on its way.
    """
    checkpoint_root(links.sparkSession)
    both = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "weight")
            .union(links.select(F.lit("distrust"), "target", "source", "weight")))
    sent = both.groupBy("kind", "host").agg(F.sum("weight").alias("sent"))
    shares = materialize(both.join(sent, ["kind", "host"])
                         .select("kind", "host", "next", (F.col("weight") / F.col("sent") * fading).alias("share")))
    moving = materialize(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0"))
    arrived, left = [moving], 1.0
    while left >= tolerance:
        moving = materialize(moving.join(shares, ["kind", "host"])
                             .groupBy(F.col("next").alias("host"), "kind")
                             .agg(F.sum(F.col("score") * F.col("share")).alias("score")))
        arrived.append(moving.select("host", "kind", "score"))
        left *= fading
    return (reduce(DataFrame.union, arrived).groupBy("host")
            .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
                   for kind in ("trust", "distrust")]))


def judge_pages(pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. Other pages are blocked if more distrust than trust reached their
    host, else allowed, so hosts that nothing is known about are allowed. A host's
    seed scores are the shares of its pages that rules allow and block.
    """
    host, path = url_parts(url)
    parts = pages.withColumns({"host": host, "path": path})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                         F.lit(None).cast("string"))
    judged = ruled.withColumn("verdict", verdict)
    seeds = judged.where("host <> ''").groupBy("host").agg(
        *[F.avg((F.coalesce("verdict", F.lit("")) == kind).cast("double")).alias(name)
          for name, kind in (("trust", ALLOW), ("distrust", BLOCK))])
    links = host_links(pages.select(host.alias("host"), F.col(html).alias("html")))
    scores = propagate(links, seeds).withColumnsRenamed({"host": "_host", "trust": "_trust", "distrust": "_distrust"})
    scored = judged.join(scores, judged.host == scores["_host"], "left").drop("trust", "distrust", "_host")
    return scored.withColumns({
        "trust": F.coalesce("_trust", F.lit(0.0)), "distrust": F.coalesce("_distrust", F.lit(0.0)),
        "verdict": F.coalesce("verdict", F.when(F.col("_distrust") > F.col("_trust"), BLOCK).otherwise(ALLOW)),
    }).drop("_trust", "_distrust")

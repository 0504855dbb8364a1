"""Allowing or blocking pages by rules, and where no rule fits by the trust of their host.

Trust starts at hosts whose pages the rules allow and follows links (personalised PageRank).
Distrust starts at hosts whose pages the rules block and runs against the links: who links to a
blocked host shares the blame. A host is blocked where distrust outweighs trust.
"""

import os
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Share of a host's score that it passes on. Passing on ends when no more than this part of the scores still moves.
DAMPING, STILL = 0.85, 1e-6
#: Rounds between written tables, which keep plans short.
ROUNDS_A_TABLE = 10


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty for null
    and where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, allow); null if none does. A rule fits its host
    and all its subdomains where the path starts with the rule's."""
    fitting = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))
        fitting = F.when(fits, own).otherwise(fitting)
    return fitting


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) between different hosts of ``pages`` (host, html).

    Links with a host of their own count once for each page. A host and the nearest host above it
    in the domain tree vouch for each other, as one owner runs both.
    """
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s<>]+)"""), F.lit(1)))
    found = pages.select(F.col("host").alias("src"), F.explode(links).alias("url"))
    absolute = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    linked = found.select("src", host_of(absolute).alias("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels)), lambda k: F.struct(k.alias("cut"), F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("dst")))
    parents = hosts.filter(F.size(labels) > 1).select(F.col("host").alias("src"), F.explode(above).alias("up")).select("src", "up.*")
    nearest = parents.join(hosts.select(F.col("host").alias("dst")), "dst").groupBy("src").agg(F.min_by("dst", "cut").alias("dst"))
    family = nearest.unionByName(nearest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = linked.unionByName(family.withColumn("weight", F.lit(1).cast("bigint")))
    return edges.filter((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != "")).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """(host, trust, distrust) of every host that any reaches. ``seeds`` (host, kind, weight) has weights
    that add up to one for each kind: 1 for trust, -1 for distrust."""
    forward = edges.select(F.lit(1).alias("kind"), "src", "dst", "weight")
    ways = forward.unionByName(edges.select(F.lit(-1).alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out = ways.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    ways = ways.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    ways, start = written(ways, os.path.join(folder, "ways")), written(seeds, os.path.join(folder, "seeds"))
    # What a host still has to pass on; scores are the sums of what arrived in all rounds.
    moving = start.select("kind", "host", F.col("weight").alias("score"))
    scores = moving
    for k in count(1):
        passed = moving.withColumnRenamed("host", "src").join(ways, ["kind", "src"])
        moving = passed.groupBy("kind", F.col("dst").alias("host")).agg((F.sum(F.col("score") * F.col("share")) * DAMPING).alias("score"))
        if k % ROUNDS_A_TABLE == 0:
            moving = written(moving, os.path.join(folder, f"moving-{k}"))
        scores = scores.unionByName(moving)
        if k % ROUNDS_A_TABLE == 0:
            scores = written(scores.groupBy("kind", "host").agg(F.sum("score").alias("score")), os.path.join(folder, f"scores-{k}"))
            if (moving.agg(F.sum("score")).first()[0] or 0.0) <= STILL:
                break
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) * (1 - DAMPING)
    return scores.groupBy("host").agg(of(1).alias("trust"), of(-1).alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], folder: str, threshold: float = 0.0) -> DataFrame:
    """For each row of ``pages`` (page_id, url, html): page_id, host, path, rule (null if none fits), verdict
    (allow or block), and the host's trust and distrust.

    A rule decides where one fits. Elsewhere a page is blocked if its host's distrust exceeds its trust
    by more than ``threshold``; hosts that neither reaches, and pages without a host, are allowed. Null
    urls have an empty host and path. ``folder`` is a new folder for the host graph.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    ruled = judged.filter(F.col("own").isNotNull()).groupBy("host", F.when(F.col("own.allow"), 1).otherwise(-1).alias("kind"))
    seeds = ruled.agg(F.count(F.lit(1)).cast("double").alias("pages"))
    sums = seeds.groupBy("kind").agg(F.sum("pages").alias("sum"))
    seeds = seeds.join(F.broadcast(sums), "kind").select("host", "kind", (F.col("pages") / F.col("sum")).alias("weight"))
    scores = propagate(host_edges(judged.select("host", "html")), seeds, folder)
    rows = judged.select("page_id", "host", "path", "own").join(scores, "host", "left")
    blocked = F.coalesce(F.col("distrust") - F.col("trust") > threshold, F.lit(False))
    return rows.select(
        "page_id", "host", "path", "own.rule",
        F.when(F.coalesce("own.allow", ~blocked), "allow").otherwise("block").alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )

"""Allowing or blocking web addresses by rules and by what rules say about similar paths.

The longest matching rule decides. For other addresses, a tree of path
templates is built per host: rare path segments become wildcards, sibling
branches with like shares of blocked addresses are merged, and a template is
rejected when the smoothed share in its branch is high. Addresses without a
rule count as not blocked, so that a few blocked ones cannot speak for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.common import UPPER, stored
from tablefit.sources.tables import read_table

#: Rule ("host/path prefix") and what it says.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty without a ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], say: int) -> Column:
    """The longest rule that fits (``say=0``) or its verdict (``say=1``); null if none fits.

    A rule fits its host and all subdomains when the path starts with the
    rule's path. The list becomes one expression, so it is meant for tens of
    rules, not for block lists of whole sites.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        name, slash, prefix = rule[0].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule[say])).otherwise(found)
    return found


def path_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Add ``parent`` and ``template`` to ``pages`` (host, path, ...): the path with variable parts as ``*``.

    Below each host and template, a segment stays literal if at least
    ``min_pages`` addresses have it, however many others there are. The tree
    grows level by level. A host is done after the last level at which that many
    of its addresses have the same segment, as all later ones are variable.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    tree = pages.withColumn("_segments", segments).withColumn("parent", F.lit("")).withColumn("template", F.lit(""))
    repeated = (
        tree.select("host", F.posexplode("_segments").alias("_level", "_segment"))
        .groupBy("host", "_level", "_segment")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
    )
    levels = stored(repeated.groupBy("host").agg((F.max("_level") + 1).alias("_levels")), "url-levels")
    deepest = levels.agg(F.max("_levels")).first()[0] or 0
    tree = tree.join(levels, "host", "left").withColumn("_levels", F.least(F.size("_segments"), F.coalesce("_levels", F.lit(0))))
    finished = []
    for level in range(deepest + 1):
        left = F.size("_segments") - level
        variable = lambda n: F.concat("template", F.repeat(F.lit("/*"), n))
        finished.append(
            tree.where(F.col("_levels") == level)
            .withColumn("parent", F.when(left > 0, variable(left - 1)).otherwise(F.col("parent")))
            .withColumn("template", variable(left))
            .drop("_segments", "_levels", "_segment")
        )
        if level == deepest:
            break
        tree = tree.where(F.col("_levels") > level).withColumn("_segment", F.get("_segments", F.lit(level)))
        counts = tree.groupBy("host", "template", "_segment").agg(F.count("*").alias("n"))
        literal = counts.where(F.col("n") >= min_pages).drop("n").withColumn("_literal", F.lit(True))
        child = F.concat("template", F.lit("/"), F.when(F.col("_literal"), F.col("_segment")).otherwise("*"))
        tree = tree.join(literal, ["host", "template", "_segment"], "left").withColumn("parent", F.col("template"))
        tree = stored(tree.withColumn("template", child).drop("_literal", "_segment"), "url-level")
    return reduce(DataFrame.unionByName, finished)


def branch_purity(pages: DataFrame, strength: float = 4.0, z: float = 1.96) -> DataFrame:
    """Share of blocked addresses per (host, template) of ``pages``, and purity, the smoothed share of its branch.

    ``pages`` has host, parent, template and blocked (boolean). Siblings with
    equal shares are one branch. Branches are put in order of their shares, and
    neighbours whose shares differ by less than ``z`` standard errors are merged.
    The share of all addresses counts as ``strength`` further ones in each merged branch.
    """
    nodes = pages.groupBy("host", "parent", "template").agg(
        F.count("*").alias("n"), F.sum(F.col("blocked").cast("long")).alias("bad")
    )
    nodes = nodes.withColumn("share", F.col("bad") / F.col("n"))
    overall = pages.agg(F.avg(F.col("blocked").cast("double")).alias("overall"))
    siblings = Window.partitionBy("host", "parent").orderBy("share")
    n0, bad0 = F.lag("n").over(siblings), F.lag("bad").over(siblings)
    pooled = (F.col("bad") + bad0) / (F.col("n") + n0)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / n0))
    differs = F.col("share") - bad0 / n0 > z * error
    merged = Window.partitionBy("host", "parent", "branch")
    total = lambda c: F.sum(c).over(merged)
    branches = (
        nodes.groupBy("host", "parent", "share")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .withColumn("differs", F.coalesce(differs, F.lit(False)).cast("int"))
        .withColumn("branch", F.sum("differs").over(siblings))
        .withColumn("n_branch", total("n"))
        .withColumn("bad_branch", total("bad"))
        .crossJoin(F.broadcast(overall))  # one row
        .withColumn("purity", (F.col("bad_branch") + strength * F.col("overall")) / (F.col("n_branch") + strength))
    )
    same = ["host", "parent", "share"]
    return nodes.join(branches.select(*same, "purity"), same).select("host", "template", "share", "purity")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, reject_from: float = 0.8) -> DataFrame:
    """Add host, path, rule, template, purity and verdict to ``pages`` (page_id, url).

    Addresses without a rule are blocked only where rules block most addresses
    of their template, and the smoothed blocked share of its branch is at least
    ``reject_from``. Null addresses have an empty host and path.
    """
    host, path = split_url(F.col("url"))
    rule = lambda say: matching_rule(F.col("host"), F.col("path"), rules, say)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", rule(0)).withColumn("said", rule(1))
    tree = stored(path_templates(ruled), "url-templates")
    counted = tree.withColumn("blocked", F.col("said").eqNullSafe("block"))
    rejected = (F.col("share") > 0.5) & (F.col("purity") >= reject_from)
    verdict = F.coalesce("said", F.when(rejected, "block").otherwise("allow"))
    return (
        tree.join(branch_purity(counted), ["host", "template"])
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page address."""
    return judge(read_table(spark, tables, "pages").select("page_id", "url"))

"""Allowing or blocking pages by host rules, and by what pages of the same path template were like.

A few rules decide whole hosts and folders. The pages they decide also label the others: each host's
paths form a tree of templates, in which segments that few pages share become wildcards. A branch
whose share of blocked pages does not differ from the branch above it is merged into that one, and a
page is judged by the smoothed share of the branch it ends in.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.scratch import saved

WILDCARD = "*"


class Rule(NamedTuple):
    """A verdict for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    small = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(small, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict. ``rules`` is a short list."""
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def path_templates(paths: DataFrame, min_pages: int) -> DataFrame:
    """``(host, path, pages, template)`` for ``paths(host, path, pages)``, which names each path once.

    A template is the path's segments, with wildcards for those that fewer than ``min_pages`` pages of
    the host have in that place. Segments are compared as rows of their own, so a host may keep any number.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    placed = paths.select("host", "path", "pages", F.posexplode_outer(segments).alias("place", "segment"))
    common = (placed.groupBy("host", "place", "segment").agg(F.sum("pages").alias("seen")).where(F.col("seen") >= min_pages)
              .select("host", "place", "segment", F.lit(True).alias("common")))
    name = F.when(F.col("common"), F.col("segment")).otherwise(WILDCARD)
    named = F.when(F.col("place").isNotNull(), F.struct("place", name.alias("name")))
    # Spark splits the rows of a very frequent segment over several tasks in a merge join.
    return (placed.join(common.hint("merge"), ["host", "place", "segment"], "left").groupBy("host", "path", "pages")
            .agg(F.array_sort(F.collect_list(named)).getField("name").alias("template")))


def branch_shares(templates: DataFrame, strength: float, z: float) -> DataFrame:
    """``(host, template, blocked_share)`` from ``templates(host, template, labelled, blocked)``.

    A branch is set apart if its blocked share differs from that of the branch above by more than
    ``z`` standard errors; a template takes the share of the last such branch on its way, drawn
    towards the share over all hosts by ``strength`` pages.
    """
    depth = F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth")
    branches = templates.select("*", depth).withColumn("branch", F.expr("slice(template, 1, depth)"))
    totals = saved(branches.groupBy("host", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")), templates.count())
    every = totals.where(F.size("branch") == 0).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
    overall = every.select(F.coalesce(F.try_divide("b", "l"), F.lit(0.0)).alias("overall"))
    above = totals.select("host", F.col("branch").alias("parent"), F.col("labelled").alias("all"), F.col("blocked").alias("all_blocked"))
    parent = F.expr("slice(branch, 1, greatest(size(branch) - 1, 0))")
    share, usual = F.try_divide("blocked", "labelled"), F.try_divide("all_blocked", "all")
    error = F.sqrt(usual * (1 - usual) * (F.try_divide(F.lit(1.0), F.col("labelled")) - F.try_divide(F.lit(1.0), F.col("all"))))
    apart = (F.size("branch") == 0) | F.coalesce(F.abs(share - usual) > z * error, F.lit(False))
    smoothed = (F.col("blocked") + strength * F.col("overall")) / (F.col("labelled") + strength)
    judged = (totals.withColumn("parent", parent).join(above, ["host", "parent"]).where(apart)
              .join(F.broadcast(overall)).select("host", "branch", smoothed.alias("share")))
    return (branches.select("host", "template", "branch", "depth").join(judged, ["host", "branch"])
            .groupBy("host", "template").agg(F.max_by("share", "depth").alias("blocked_share")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], block_above: float = 0.5, min_pages: int = 5, strength: float = 10.0,
               z: float = 3.0, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is the longest rule that fits, else NULL; then the verdict is ``block`` if the blocked
    share of the page's template is above ``block_above``, else ``allow``. A URL that is NULL or has
    no ``://`` has an empty host and path, which form a host of their own. Repeated rows keep a row
    each. Other columns are not read.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = parts.count()
    paths = saved(parts.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")), rows)
    placed = saved(path_templates(paths, min_pages), rows).withColumn("fit", matching_rule(rules, F.col("host"), F.col("path")))

    def pages_where(test: Column) -> Column:
        return F.sum(F.when(test, F.col("pages")).otherwise(0))

    templates = placed.groupBy("host", "template").agg(
        pages_where(F.col("fit").isNotNull()).alias("labelled"), pages_where(F.col("fit.verdict") == "block").alias("blocked"))
    shares = branch_shares(saved(templates, rows), strength, z)
    learned = F.when(F.col("blocked_share") > block_above, "block").otherwise("allow")
    verdicts = placed.join(shares, ["host", "template"], "left").select(
        "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"))
    return parts.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")

"""Page filter by url: fixed rules first, then templates of paths.

Rules decide the pages they fit. For all others, a tree of path templates is
learned per host. Segments that are rare in their branch become wildcards; sibling
branches whose shares of blocked pages do not differ, measured on pages whose
documents are labelled, merge into one, at every level of the tree. A page is blocked if the smoothed share of blocked pages of its template
reaches a half; the share is drawn towards that of the host, and this one towards
all pages, so that a template with little evidence follows its surroundings.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civispark.llm.workspace import stored

#: Levels of the tree; what follows in a longer path counts as its last segment.
LEVELS = 8
#: Share of its branch's pages that a segment needs to stay literal, and pages at least.
SHARE, LEAST = 0.02, 5
#: Share of the host's pages that it needs too. So a host has at most some ten thousand templates a level.
HOST_SHARE = 1e-4
#: Standard errors by which a branch must differ from its siblings to stay apart.
ERRORS = 3.0
#: Pages that the surroundings count for when shares are smoothed.
WEIGHT = 5.0
BLOCKED = 0.5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url; empty without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def document_number(url: Column) -> Column:
    """The number that ends the path of a page, before any extension: the id of its document; or null."""
    return F.regexp_extract(split_url(url)[1], r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def matched_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, to verdict) that fits the host or a parent of it, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        of_host = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits.append(F.when(of_host & F.startswith(path, F.lit(slash + start)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _shapes(pages: DataFrame) -> DataFrame:
    """``pages`` with ``template``: the segments of the path, ``*`` for those that are rare in their branch.

    The tree grows by one level in each turn. What a turn finds is stored, so that
    Spark knows its size and sends it to the pages if it is small.
    """
    spark = pages.sparkSession
    pages = pages.withColumn("segments", F.split("path", "/", LEVELS + 1)).withColumn("template", F.array(F.lit("")))
    hosts = stored(spark, pages.groupBy("host").agg(F.count("*").alias("pages"), F.max(F.size("segments")).alias("deepest")), "hosts")
    for level in range(1, hosts.agg(F.max("deepest")).first()[0] or 0):
        pages = pages.withColumn("segment", F.get("segments", F.lit(level)))
        counted = pages.where("segment is not null").groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        branches = counted.groupBy("host", "template").agg(F.sum("n").alias("branch"))
        frequent = (F.col("n") >= LEAST) & (F.col("n") >= SHARE * F.col("branch")) & (F.col("n") >= HOST_SHARE * F.col("pages"))
        literal = counted.join(branches, ["host", "template"]).join(hosts, "host").where(frequent)
        literal = stored(spark, literal.select("host", "template", "segment", F.lit(True).alias("literal")), "segments")
        pages = pages.join(literal, ["host", "template", "segment"], "left")
        grown = F.concat("template", F.array(F.when(F.col("literal") | (F.col("segment") == ""), F.col("segment")).otherwise("*")))
        pages = pages.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(grown)).drop("segment", "literal")
    return pages.drop("segments")


def alike_groups(counts: list[tuple[int, int]]) -> list[int]:
    """A group number for each branch, given how many of its pages are labelled and blocked.

    Branches stand in the order of their blocked shares. The two neighbours that
    differ least, in standard errors, merge until all differ by over ``ERRORS``.
    Branches without labels say nothing and form a group of their own.
    """
    order = sorted((k for k, (n, _) in enumerate(counts) if n), key=lambda k: (counts[k][1] / counts[k][0], k))
    groups = [([k], *counts[k]) for k in order]

    def errors(one: tuple, other: tuple) -> float:
        (_, n, x), (_, m, y) = one, other
        pooled = (x + y + 0.5) / (n + m + 1)
        return abs(x / n - y / m) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))

    while len(groups) > 1:
        apart, at = min((errors(groups[k], groups[k + 1]), k) for k in range(len(groups) - 1))
        if apart > ERRORS:
            break
        groups[at : at + 2] = [tuple(x + y for x, y in zip(groups[at], groups[at + 1], strict=True))]
    number = {k: g for g, (members, _, _) in enumerate(groups) for k in members}
    return [number.get(k, -1) for k in range(len(counts))]


def _merged(templates: pd.DataFrame) -> pd.DataFrame:
    """One host's templates with ``merged``, from the deepest level to the first.

    Branches that differ in one segment only, and not in what they lead to, become
    one if they are alike: ``/(de|fr)/*`` stands for ``/de/*`` and ``/fr/*``.
    """
    merged = [tuple(t) for t in templates["template"]]
    counts = list(zip(templates["labelled"].tolist(), templates["blocked"].tolist(), strict=True))
    for level in range(max(map(len, merged)) - 1, 0, -1):
        totals: dict[tuple, tuple[int, int]] = {}
        for path, (n, x) in zip(merged, counts, strict=True):
            m, y = totals.get(path, (0, 0))
            totals[path] = n + m, x + y
        siblings = defaultdict(list)
        for path in sorted(totals):
            if len(path) > level and path[level]:
                siblings[path[:level], path[level + 1 :]].append(path)
        renamed = {}
        for (before, after), paths in siblings.items():
            groups = defaultdict(list)
            for path, group in zip(paths, alike_groups([totals[p] for p in paths]), strict=True):
                groups[group].append(path)
            for group in groups.values():
                if len(group) > 1:
                    name = f"({'|'.join(p[level] for p in group)})"
                    renamed |= {p: (*before, name, *after) for p in group}
        merged = [renamed.get(p, p) for p in merged]
    return templates.assign(merged=["/".join(p) for p in merged])


def _shares(templates: DataFrame) -> DataFrame:
    """``(host, template, merged, share)`` from ``(host, template, labelled, blocked)`` after merging like branches."""
    templates = templates.groupBy("host").applyInPandas(_merged, "host string, template array<string>, labelled long, blocked long, merged string")
    templates = stored(templates.sparkSession, templates, "templates")
    labelled, blocked = templates.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    overall = (blocked + 1) / (labelled + 4)
    hosts = templates.groupBy("host").agg(((F.sum("blocked") + WEIGHT * overall) / (F.sum("labelled") + WEIGHT)).alias("around"))
    branches = templates.groupBy("host", "merged").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    share = (F.col("blocked") + WEIGHT * F.col("around")) / (F.col("labelled") + WEIGHT)
    branches = branches.join(hosts, "host").select("host", "merged", share.alias("share"))
    return stored(templates.sparkSession, templates.select("host", "template", "merged").join(branches, ["host", "merged"]), "shares")


def judge_pages(pages: DataFrame, rules: dict[str, str], labels: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, share)``, one row per row of ``pages`` (page_id, url, document).

    ``labels`` (document, unwanted) say which documents should not be taken; one
    with labels for and against it should not.

    ``rules`` map hosts with the start of a path (``example.org/en/``) to ``allow``
    or ``block``. A null url, and one without ``://``, has an empty host and path,
    and is judged like any other page of that empty host.
    """
    host, path = split_url(F.col("url").cast("string"))
    pages = pages.select("page_id", "document", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest), rules, F.lit(None).cast("string"))
    pages = _shapes(pages.withColumn("ruled", verdict))
    labels = labels.groupBy("document").agg(F.max("unwanted").alias("unwanted"))
    # counted before the join, so that pages without a document never meet in one task
    templates = pages.groupBy("host", "template", "document").agg(F.count("*").alias("n")).join(labels, "document", "left")
    counts = [F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in (("labelled", F.col("unwanted").isNotNull()), ("blocked", F.col("unwanted")))]
    templates = templates.groupBy("host", "template").agg(*counts)
    pages = pages.join(_shares(templates), ["host", "template"])
    learned = F.when(F.col("share") >= BLOCKED, "block").otherwise("allow")
    return pages.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), F.col("merged").alias("template"), "share")

"""Allow or block page addresses: fixed rules first, then learned path templates.

The addresses that a rule decides are the labelled ones. Each host has a tree
of path templates, grown one segment at a time. Numbers, and values seen on one
page only, become wildcards. Siblings whose share of blocked pages can't be told
from their parent's are merged into one branch; so are those clearly above it,
and those clearly below. A branch grows while it has pages of both verdicts. Its
share is smoothed with its parent's, a host's with that over all hosts. Pages of
a template whose share reaches one half are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.setup import prepare

PRIOR = 5.0  # labelled pages that the parent counts for
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, null if none fits.

    A rule is ``host/path``: it fits its host and all subdomains where the
    path starts with the rule's. The list is an argument of some hundred
    rules at most.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _smooth(share: Column) -> Column:
    """The share of blocked pages, where ``share`` counts for some labelled pages more."""
    return (F.sum("blocked") + PRIOR * F.first(share)) / (F.sum("known") + PRIOR)


def path_templates(leaves: DataFrame) -> DataFrame:
    """Add ``template`` and ``share`` to rows of ``host, segments, pages, known, blocked``, one for each kind of path.

    A template has a sign for every segment: ``*`` for values that are alike,
    ``+`` and ``-`` for those with more or fewer blocked pages.
    """
    overall = leaves.agg(F.coalesce(F.sum("blocked") / (F.sum("known") + PRIOR), F.lit(0.0))).first()[0] or 0.0
    node = ["host", "template"]
    shares = leaves.groupBy("host").agg(_smooth(F.lit(overall)).alias("share"))
    leaves = leaves.join(shares, "host").withColumns({"template": F.lit(""), "open": F.lit(True)}).checkpoint()
    for level in range(leaves.agg(F.max(F.size("segments"))).first()[0] or 0):
        mixed = leaves.where("open").groupBy(*node).agg(F.sum("known").alias("all"), F.sum("blocked").alias("bad")).where("bad > 0 and bad < all").select(*node)
        if mixed.isEmpty():
            break
        value = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        growing = leaves.where("open").join(mixed, node, "left_semi").withColumn("value", value)
        expected = F.sum("known") * F.first("share")
        apart = F.pow(F.sum("blocked") - expected, 2) > 4 * expected * (1 - F.first("share"))
        signs = (
            growing.groupBy(*node, "value")
            .agg(F.when(apart & (F.sum("pages") > 1), F.when(F.sum("blocked") > expected, "+").otherwise("-")).alias("sign"))
            .where("sign is not null")
        )
        grown = growing.join(signs, [*node, "value"], "left").withColumn("template", F.concat("template", F.coalesce("sign", F.lit("*")))).drop("value", "sign")
        shares = grown.groupBy(*node).agg(_smooth(F.col("share")).alias("share"))
        grown = grown.drop("share").join(shares, node)
        done = leaves.where("not open").unionByName(leaves.where("open").join(mixed, node, "left_anti").withColumn("open", F.lit(False)))
        leaves = done.unionByName(grown).checkpoint()
    return leaves.drop("open")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    Null addresses and those without ``://`` have an empty host and path and
    are judged like one host's pages. Without a labelled page all are allowed.
    Columns of the four new names are replaced; all others stay.
    """
    prepare(pages.sparkSession)
    host, path = host_and_path(F.col(url_column))
    row = F.struct(*(c for c in pages.columns if c not in ("host", "path", "rule", "verdict"))).alias("row")
    judged = pages.select(row, host.alias("host"), path.alias("path"))
    rule, known = matching_rule(F.col("host"), F.col("path"), rules)
    kind = F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "*")
    judged = judged.select("row", "host", "path", rule.alias("rule"), known.alias("known"), kind.alias("kind"))
    leaves = judged.groupBy("host", "kind").agg(
        F.count("*").alias("pages"), F.count("known").alias("known"), F.count_if(F.col("known") == "block").alias("blocked"))
    found = path_templates(leaves.withColumn("segments", F.split("kind", "/"))).select("host", "kind", "share")
    verdict = F.coalesce("known", F.when(F.col("share") >= 0.5, "block").otherwise("allow"))
    return judged.join(found, ["host", "kind"], "left").select("row.*", "host", "path", "rule", verdict.alias("verdict"))

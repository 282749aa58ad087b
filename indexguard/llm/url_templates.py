"""Filtering of web addresses by rules and by the path templates they teach.

Addresses that a rule decides are labelled examples for the rest. Per host, paths form a
tree: a segment that carries too small a share of its parent's pages becomes a wildcard, and
sibling branches whose labels don't differ significantly are merged. A template is rejected
when its purity, the share of blocked examples, is above one half. Few examples are smoothed
toward the purity of the enclosing template, up to the host and then to the same path on all
hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEPTH = 4  # levels of the tree; what lies deeper is one more wildcard
LITERAL_SHARE = 0.02  # a segment with less of its parent's pages is variable
LITERAL_PAGES = 3
PRIOR_PAGES = 4.0  # examples that the enclosing template's purity counts for
SIMILAR = 1.96  # standard errors within which two branches are alike
WILDCARD = "*"


@dataclass(frozen=True)
class Rule:
    """Decides all addresses of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def by_rule(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The text and verdict of the longest rule that fits ``host`` and ``path``, or nulls."""
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found, verdict = F.when(fits, rule.text).otherwise(found), F.when(fits, rule.verdict).otherwise(verdict)
    return found, verdict


def frequent(counts: DataFrame, parent: list[str]) -> DataFrame:
    """The segments with a fair share of their parent's pages."""
    parents = counts.groupBy(*parent).agg(F.sum("own").alias("all"))
    enough = (F.col("own") >= LITERAL_PAGES) & (F.col("own") >= LITERAL_SHARE * F.col("all"))
    return counts.join(parents, parent).where(enough).select(*parent, "segment", F.lit(True).alias("frequent"))


def templates(paths: DataFrame) -> DataFrame:
    """Adds ``template`` to rows of (host, segments, pages, ...): the path with its variable
    segments as wildcards, decided level by level under the template so far. A segment is kept
    when it is frequent on its host or, for hosts with few pages, over all hosts."""
    rows = paths.withColumn("template", F.lit(""))
    for level in range(1, DEPTH + 1):
        segment = F.get("segments", F.lit(level - 1))
        here = rows.withColumn("segment", segment)
        counts = here.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("pages").alias("own"))
        everywhere = counts.groupBy("template", "segment").agg(F.sum("own").alias("own"))
        literal = frequent(counts, ["host", "template"]).withColumnRenamed("frequent", "here")
        common = frequent(everywhere, ["template"]).withColumnRenamed("frequent", "anywhere")
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.when(F.coalesce("here", "anywhere"), F.col("segment")).otherwise(WILDCARD)))
        rows = (
            here.join(literal, ["host", "template", "segment"], "left")
            .join(common, ["template", "segment"], "left")
            .withColumn("template", F.concat("template", step))
            .drop("segment", "here", "anywhere")
            .checkpoint()
        )
    deeper = F.when(F.size("segments") > DEPTH, "/" + WILDCARD * 2).otherwise("")
    return rows.withColumn("template", F.concat("template", deeper))


def smoothed(blocked: str, labelled: str, prior: Column) -> Column:
    return (F.col(blocked) + PRIOR_PAGES * prior) / (F.col(labelled) + PRIOR_PAGES)


def merged_branches(leaves: DataFrame) -> DataFrame:
    """Gives siblings (same host and parent) whose purities don't differ significantly one
    ``branch``: in order of purity, a new one begins where the step to the next is significant.
    A parent has few literal children, as each holds a least share of its pages."""
    siblings = Window.partitionBy("host", "parent").orderBy("raw", "template")
    error = F.sqrt(0.25 / (F.col("labelled") + 1) + 0.25 / (F.lag("labelled").over(siblings) + 1))
    apart = (F.col("raw") - F.lag("raw").over(siblings)) > SIMILAR * error
    raw = leaves.withColumn("raw", (F.col("blocked") + 0.5) / (F.col("labelled") + 1))
    return raw.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "branch", F.sum("apart").over(siblings)
    ).drop("apart", "raw")


def judged_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides it (or null),
    ``verdict`` (``allow`` or ``block``), ``template`` and ``purity`` of that template.

    A null address and one without ``://`` have an empty host and path, and are judged like
    any other host's. Without any labelled example, all is allowed. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url_column))
    rule, verdict = by_rule(rules)
    parsed = (
        pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
        .withColumn("rule", rule)
        .withColumn("decided", verdict)
    )
    known = (
        parsed.groupBy("host", "path")
        .agg(F.count("*").alias("pages"), F.count("decided").alias("labelled"), F.count_if(F.col("decided") == "block").alias("blocked"))
        .withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    )
    typed = templates(known)
    leaf = typed.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    tree = merged_branches(leaf.withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))).checkpoint()

    total = tree.agg(((F.sum("blocked") + 0.5) / (F.sum("labelled") + 1)).alias("purity"))
    everywhere = tree.groupBy("template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    everywhere = everywhere.select("template", smoothed("b", "n", F.coalesce(total.scalar(), F.lit(0.0))).alias("everywhere"))
    hosts = tree.groupBy("host").agg(F.sum("blocked").alias("host_blocked"), F.sum("labelled").alias("host_labelled"))
    branches = tree.groupBy("host", "parent", "branch").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    purity = (
        tree.join(branches, ["host", "parent", "branch"]).join(hosts, "host").join(everywhere, "template")
        .select("host", "template", smoothed("b", "n", smoothed("host_blocked", "host_labelled", F.col("everywhere"))).alias("purity"))
    )
    by_path = typed.select("host", "path", "template").join(purity, ["host", "template"])
    learnt = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return parsed.join(by_path, ["host", "path"]).select(
        id_column, "host", "path", "rule", F.coalesce("decided", learnt).alias("verdict"), "template", "purity"
    )

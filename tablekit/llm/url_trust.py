"""URL filtering by rules, with a link-graph verdict for pages that no rule covers.

Rules name a host (with all its subdomains) and a path prefix; the longest matching rule decides.
The remaining pages are judged by their host: trust flows from hosts whose pages are mostly allowed
along their links (personalised PageRank), and distrust flows from mostly blocked hosts backwards,
to the hosts that link to them. A host that gathers more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` ('allow' or 'block') for a host, its subdomains, and paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?``, ``#`` or end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that covers a host and path as struct(rule, verdict), or NULL.

    The rules are written into the query, so keep the list to a few hundred policy rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        covers = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(covers, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between different hosts (``source``, ``target``, ``weight``).

    ``pages`` has ``host`` and ``links`` (hosts that the page links to). A host is also linked, both
    ways, with the nearest parent domain that has pages of its own, as with ``blog.`` or ``m.``.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode("links").alias("target"))
    hosts = pages.select("host").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(2), F.size(labels)), lambda i: F.struct(i.alias("skipped"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("parent")))
    above = hosts.where(F.size(labels) > 1).select("host", F.inline(parents))
    nearest = (
        above.join(hosts.select(F.col("host").alias("parent")), "parent")
        .groupBy("host")
        .agg(F.min_by("parent", "skipped").alias("parent"))
    )
    family = nearest.select(F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("parent").alias("target")), F.struct(F.col("parent").alias("source"), F.col("host").alias("target")))).alias("e")).select("e.*")
    return linked.unionByName(family).where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, each column summing to 1 or to 0. Returns the
    same columns after ``rounds`` steps. What reaches a host without onward links stays there.
    """
    forward = links.select(F.lit(True).alias("trusted"), F.col("source").alias("host"), F.col("target").alias("to"), "weight")
    backward = links.select(F.lit(False).alias("trusted"), F.col("target").alias("host"), F.col("source").alias("to"), "weight")
    edges = forward.unionByName(backward)
    total = edges.groupBy("trusted", "host").agg(F.sum("weight").alias("total"))
    edges = materialize(edges.join(total, ["trusted", "host"]).select("trusted", "host", "to", (F.col("weight") / F.col("total")).alias("share")))
    start = materialize(
        seeds.select("host", F.explode(F.create_map(F.lit(True), F.col("trust"), F.lit(False), F.col("distrust"))).alias("trusted", "seed")).where("seed > 0")
    )
    base = start.select("trusted", "host", (F.col("seed") * (1 - damping)).alias("score"))
    scores = base
    for step in range(1, rounds + 1):
        moved = scores.join(edges, ["trusted", "host"]).select("trusted", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = moved.unionByName(base).groupBy("trusted", "host").agg(F.sum("score").alias("score"))
        if step % 5 == 0:
            scores = materialize(scores)
    side = lambda kind: F.sum(F.when(F.col("trusted") == kind, F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg(side(True).alias("trust"), side(False).alias("distrust"))


def judge_pages(
    pages: DataFrame,
    rules: list[UrlRule],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    damping: float = 0.85,
    rounds: int = 10,
) -> DataFrame:
    """Allow or block every page.

    Returns the id, ``host``, ``path``, ``rule`` (NULL where none fits), ``verdict``, and the ``trust``
    and ``distrust`` of the host. Hosts over half of whose pages are allowed by rules are trusted seeds,
    over half blocked are blocked seeds. Pages without a rule are blocked when their host's distrust
    exceeds its trust. A NULL url, or one without ``://``, has an empty host and path and is judged as
    the empty host; NULL html has no links. Repeated ids keep a row each.
    """
    url = F.col(url_column)
    links = F.regexp_extract_all(F.coalesce(F.col(html_column), F.lit("")), F.lit(_LINK), F.lit(1))
    named = pages.select(
        F.col(id_column).alias("id"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        F.transform(links, lambda h: F.translate(h, _UPPER, _LOWER)).alias("links"),
    )
    parsed = materialize(named.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    share = lambda verdict: F.avg((F.coalesce(F.col("found.verdict"), F.lit("")) == verdict).cast("double"))
    hosts = parsed.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    marked = hosts.select("host", (F.col("allowed") > 0.5).cast("double").alias("trust"), (F.col("blocked") > 0.5).cast("double").alias("distrust"))
    sums = marked.agg(F.sum("trust").alias("all_trust"), F.sum("distrust").alias("all_distrust")).first()
    part = lambda name, total: (F.col(name) / F.lit(float(total or 0) or 1.0)).alias(name)
    seeds = marked.select("host", part("trust", sums["all_trust"]), part("distrust", sums["all_distrust"]))
    scores = propagate(host_links(parsed), seeds, damping, rounds)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return parsed.join(scores, "host", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )

"""URL verdicts: explicit rules first, trust over the host graph for the rest.

Hosts that rules allow pass trust along links; hosts that rules block pass
distrust against the links, to those that lead to them. Both run as
personalised PageRank. Trust also passes between a host and the domain it
belongs to. Distrust never rises to a domain, which may serve many owners; a
host without links of its own takes on the distrust of its domain.

Both start from the share of a host's pages that rules allow or block, so they
mean the same in a corpus of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.storage import checkpointed

DAMPING = 0.85
ROUNDS = 8
#: A host is blocked when its distrust is more than this many times its trust.
TOLERANCE = 1.0
#: Nor is a host blocked up to this distrust. A host has 1 if rules block all its pages, and 0.85 if all its links lead to such a host.
LEVEL = 0.5

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A host, its subdomains and the start of a path, with the verdict ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest])


def host_links(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (a, b): host ``a`` links to host ``b``; and host ``a`` belongs to domain ``b``."""
    linked = pages.select(F.col("_host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)).alias("b")).withColumn("b", _lower(F.col("b")))
    hosts = linked.select(F.col("b").alias("host")).union(pages.select("_host")).filter("host != ''").distinct()
    # Every domain above a host, itself included, but for the bare top level.
    labels = F.split("host", r"\.")
    above = hosts.select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("a")).distinct()
    owned = above.withColumn("b", F.regexp_replace("a", r"^[^.]*\.", "")).filter(F.col("b").contains("."))
    real = "a != b and a != '' and b != ''"
    return linked.filter(real).distinct(), owned.filter(real)


def shared_out(links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(a, b, share): what each of the links of ``a`` counts, all together ``damping``."""
    counts = links.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    return links.join(counts, "a").select("a", "b", (damping / F.col("n")).alias("share"))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(host, rank): personalised PageRank over (a, b, share) from the seeds (host, rank), which keep their own rank."""
    links = checkpointed(links)
    ranks = seeds
    for _ in range(rounds):
        passed = links.join(ranks, F.col("a") == F.col("host")).select(F.col("b").alias("host"), (F.col("share") * F.col("rank")).alias("rank"))
        ranks = checkpointed(passed.union(seeds).groupBy("host").agg(F.sum("rank").alias("rank")))
    return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], tolerance: float = TOLERANCE, level: float = LEVEL) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every page.

    Where a rule fits, its verdict holds. Any other page has its host's: block
    if the host's distrust is above ``level`` and above ``tolerance`` times its
    trust, else allow. Null urls and those without ``://`` have an empty host
    and path and are allowed. Repeated rows are judged each.
    """
    found = matching_rule(F.col("_host"), F.col("_path"), rules)
    parsed = pages.select("page_id", "html", url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path")).withColumn("_found", found)
    linked, owned = (checkpointed(x) for x in host_links(parsed))
    share = lambda verdict: F.avg(F.coalesce(F.col("_found.verdict") == verdict, F.lit(False)).cast("double")).alias(verdict)
    seen = checkpointed(parsed.groupBy(F.col("_host").alias("host")).agg(share("allow"), share("block")))
    seeds = lambda verdict: seen.filter(F.col(verdict) > 0).select("host", F.col(verdict).alias("rank"))
    either = linked.union(owned).union(owned.select("b", "a")).distinct()
    trust = spread(shared_out(either), seeds("allow")).select(F.col("host").alias("_t"), F.col("rank").alias("trust"))
    # Each host shares out its own links, so those that lead to a popular blocked host are not let off for being many.
    leads = shared_out(linked.union(owned.join(linked.select("a").distinct(), "a", "left_anti")))
    distrust = spread(leads.select(F.col("b").alias("a"), F.col("a").alias("b"), "share"), seeds("block")).select(F.col("host").alias("_d"), F.col("rank").alias("distrust"))
    scores = trust.join(distrust, F.col("_t") == F.col("_d"), "full").select(F.coalesce("_t", "_d").alias("_scored"), "trust", "distrust").na.fill(0.0)
    judged = parsed.drop("html").join(scores, F.col("_host") == F.col("_scored"), "left").na.fill(0.0, ["trust", "distrust"])
    own = F.when((F.col("distrust") > level) & (F.col("distrust") > F.col("trust") * tolerance), "block").otherwise("allow")
    return judged.select("page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), "_found.rule", F.coalesce("_found.verdict", own).alias("verdict"), "trust", "distrust")

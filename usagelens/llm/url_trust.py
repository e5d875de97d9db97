"""URL filter: rules for known hosts, and trust spread over the host graph for all others.

Hosts that a rule allows pass trust along the edges of the host graph; hosts
that a rule blocks pass distrust against them, since a site that links to bad
sites is suspect, while one that bad sites link to is not. Both are personalised
PageRanks that start from the pages the rules judge and from linked hosts that a
rule covers as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""

#: Part of a host's rank that goes on over its edges; the rest returns to the seeds.
DAMPING = 0.7
#: Steps that are always taken; at most DAMPING ** STEPS of all rank, under 0.4 %, is then still under way.
STEPS = 16
#: Steps between stored ranks.
STRIDE = 4
#: Trust and distrust that differ by less than this part are equal: the order of a sum must not decide.
TIE = 1e-9


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, else null.

    A rule is a verdict and a host with the start of a path, such as
    ``("block", "example.org/es/")``; it covers all subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``share``: the links between hosts, each host's shares summing to 1.

    ``pages`` has ``host`` and ``html``. Besides the links in the pages, a host
    and the domain it belongs to point to each other, so that hosts without any
    link are judged by the sites around them.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    target = F.translate(F.regexp_extract("link", r"//([^/?#]*)", 1), UPPER, LOWER)
    domain = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = pages.select("host", domain.alias("domain")).distinct()
    pairs = reduce(
        DataFrame.unionAll,
        [
            links.select(F.col("host").alias("src"), target.alias("dst")),
            owned.select(F.col("host").alias("src"), F.col("domain").alias("dst")),
            owned.select(F.col("domain").alias("src"), F.col("host").alias("dst")),
        ],
    )
    counted = pairs.where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = counted.groupBy("src").agg(F.sum("n").alias("all"))
    return counted.join(out, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share"))


def host_trust(ranks: DataFrame) -> DataFrame:
    """``of_host`` with its ranks ``trust`` and ``distrust``, 0 where a walk doesn't reach it."""
    sums = [F.coalesce(F.sum(F.when(F.col("walk") == w, F.col("rank"))), F.lit(0.0)).alias(w) for w in ("trust", "distrust")]
    return ranks.groupBy(F.col("host").alias("of_host")).agg(*sums)


def trusted(trust: Column, distrust: Column, least_trust: float) -> Column:
    return trust >= (1 - TIE) * least_trust * distrust


def _settled(before: DataFrame, after: DataFrame, least_trust: float) -> bool:
    """Whether between two states of the ranks no walk reached a new host and no host's verdict changed."""
    if before.count() != after.count():
        return False
    old, new = (host_trust(r).select("of_host", trusted(F.col("trust"), F.col("distrust"), least_trust).alias(n)) for r, n in ((before, "old"), (after, "new")))
    return old.join(new, "of_host").where("old <> new").isEmpty()


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS, least_trust: float = 1.0) -> DataFrame:
    """Personalised PageRank: ``walk``, ``host`` and ``rank``.

    ``edges`` has ``walk``, ``src``, ``dst`` and ``share``, ``seeds`` has
    ``walk``, ``host`` and ``seed``; the walks don't mix. After ``steps`` steps
    it goes on until every host within reach has its rank and verdicts stay.
    """
    rank = seeds.select("walk", "host", F.col("seed").alias("rank"))
    back = seeds.select("walk", "host", ((1 - damping) * F.col("seed")).alias("rank"))
    kept = rank
    for step in count(1):
        moved = rank.withColumnRenamed("host", "src").join(edges, ["walk", "src"])
        passed = moved.select("walk", F.col("dst").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        rank = passed.unionAll(back).groupBy("walk", "host").agg(F.sum("rank").alias("rank"))
        if step % STRIDE == 0:
            before, kept = kept, stored(rank, "host-rank")
            rank = kept
            if step >= steps and _settled(before, kept, least_trust):
                return rank


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], least_trust: float = 1.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ranks.

    ``pages`` needs ``page_id``, ``url`` and ``html``. A page without a fitting
    rule is allowed if its host's trust is at least ``least_trust`` times its
    distrust. A url without a host, null ones included, and a host that neither
    reaches have no ground to be blocked and are allowed. Repeated rows each get
    a result.
    """
    judged = stored(
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn(
            "by_rule", match_rule(F.col("host"), F.col("path"), rules)
        ),
        "url-rules",
    )
    links = stored(host_edges(pages.select(url_host(F.col("url")).alias("host"), "html")), "host-edges")
    linked = links.groupBy("dst").agg(F.sum("share").alias("all"))
    against = links.join(linked, "dst").select(
        F.lit("distrust").alias("walk"), F.col("dst").alias("src"), F.col("src").alias("dst"), (F.col("share") / F.col("all")).alias("share")
    )
    edges = stored(links.select(F.lit("trust").alias("walk"), "src", "dst", "share").unionAll(against), "host-walks")

    walk = F.when(F.col("by_rule.verdict") == "allow", "trust").otherwise("distrust").alias("walk")
    hosts = links.select(F.explode(F.array("src", "dst")).alias("host")).distinct()
    whole = hosts.withColumn("by_rule", match_rule(F.col("host"), F.lit("/"), rules))
    ruled = judged.select("host", "by_rule").unionAll(whole).where("by_rule is not null")
    seeds = ruled.groupBy(walk, "host").agg(F.count("*").alias("n"))
    total = ruled.agg(F.count("*").alias("all"))  # one row
    seeds = stored(seeds.join(F.broadcast(total)).select("walk", "host", (F.col("n") / F.col("all")).alias("seed")), "host-seeds")

    ranks = host_trust(spread(edges, seeds, least_trust=least_trust))
    trust, distrust = (F.coalesce(F.col(w), F.lit(0.0)) for w in ("trust", "distrust"))
    own = F.when(trusted(trust, distrust, least_trust), "allow").otherwise("block")
    return judged.join(ranks, F.col("host") == F.col("of_host"), "left").select(
        "page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", own).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )

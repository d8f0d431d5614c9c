"""URL filter: explicit rules first, then trust and distrust over the host graph.

Hosts that rules allow are trusted seeds, hosts that rules block are distrusted
ones. Personalised PageRank carries trust along links; distrust runs against
them, since a page that links to blocked pages shares the blame. Both are counted
in pages, so hosts without links between them do not affect each other. A host with
more distrust than trust, and enough distrust for its size, is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg.session import cut_lineage

#: Absolute links; others stay on their page's own host.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def spread(edges: DataFrame, seeds: DataFrame, stay: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank: ``host`` and ``score``, in the unit of the seeds' ``mass``.

    ``edges`` has ``src``, ``dst`` and ``n``, each pair once; ``seeds`` has ``host`` and
    ``mass``. A host's score is the share ``1 - stay`` of its mass and what it receives:
    each host sends the share ``stay`` of its score along its edges, by ``n``. A host without
    edges sends nothing on. Passes end once all that one adds is at most ``tolerance``.
    """
    # What a host sends to itself comes back at once, as the sum of a geometric series.
    own = F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0))
    hosts = cut_lineage(edges.groupBy("src").agg(F.sum("n").alias("out"), (1 / (1 - stay * own / F.sum("n"))).alias("gain")))
    gains, gain = hosts.select(F.col("src").alias("host"), "gain"), F.coalesce("gain", F.lit(1.0))
    links = edges.where("src <> dst").join(hosts.select("src", "out"), "src").withColumnRenamed("dst", "host").join(gains, "host", "left")
    links = cut_lineage(links.select("src", F.col("host").alias("dst"), (F.col("n") / F.col("out") * stay * gain).alias("part")))
    given = seeds.join(gains, "host", "left").select("host", (F.col("mass") * (1 - stay) * gain).alias("score"))
    scores = cut_lineage(given.withColumn("fresh", F.col("score")))
    while (scores.agg(F.sum("fresh")).first()[0] or 0.0) > tolerance:
        sent = scores.where("fresh > 0").join(links, scores.host == links.src).select(F.col("dst").alias("host"), (F.col("fresh") * F.col("part")).alias("score"))
        both = scores.select("host", "score", F.lit(0.0).alias("fresh")).unionAll(sent.withColumn("fresh", F.col("score")))
        scores = cut_lineage(both.groupBy("host").agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh")))
    return scores.select("host", "score")


def judge(pages: DataFrame, rules: dict[str, str], keep: list[str], blocked_above: float = 0.5, least: float = 0.1) -> DataFrame:
    """The ``keep`` columns of each page with ``host``, ``path``, ``rule``, ``verdict``, ``distrust``.

    ``pages`` has ``url`` and ``html``. ``rules`` map ``host/path`` to allow or block;
    where none fits, ``verdict`` is block if the host's share of distrust in its trust
    and distrust together is over ``blocked_above``, and its distrust is worth at least the
    share ``least`` of its pages. Hosts that neither reaches, and pages without a host,
    are allowed. Rows map one to one; null html has no links.
    """
    row = F.struct(*[F.col(c) for c in keep])
    seen = pages.select(row.alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    seen = seen.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    ruling = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    seen = seen.withColumn("ruling", ruling)

    per_host = cut_lineage(seen.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("ruling") == "allow").alias("allow"), F.count_if(F.col("ruling") == "block").alias("block")))
    linked = pages.select(url_host(F.col("url")).alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("dst"))
    across = linked.withColumn("dst", F.lower("dst")).where("src <> '' AND dst <> src").groupBy("src", "dst").agg(F.count("*").alias("n"))
    # Every page also links to its own host, which keeps what its site earned.
    edges = cut_lineage(across.unionAll(per_host.select(F.col("host").alias("src"), F.col("host").alias("dst"), F.col("pages").alias("n"))))

    seeds = lambda kind: per_host.where(F.col(kind) > 0).select("host", F.col(kind).cast("double").alias("mass"))
    trust = spread(edges, seeds("allow")).withColumnRenamed("score", "trust")
    distrust = spread(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n"), seeds("block")).withColumnRenamed("score", "distrust")
    hosts = per_host.join(trust, "host", "left").join(distrust, "host", "left").fillna(0.0, ["trust", "distrust"])
    share = F.when(F.col("distrust") > 0, F.col("distrust") / (F.col("trust") + F.col("distrust"))).otherwise(0.0)
    bad = (share > blocked_above) & (F.col("distrust") >= least * F.col("pages"))
    # Stored, so that the pages of a host with very many can be joined in several tasks.
    judged = cut_lineage(hosts.select("host", bad.alias("bad"), share.alias("distrust")))
    verdict = F.coalesce("ruling", F.when(F.col("bad"), "block").otherwise("allow"))
    return seen.join(judged, "host", "left").select("row.*", "host", "path", "rule", verdict.alias("verdict"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))

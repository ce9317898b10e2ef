"""URL verdicts from rules and from trust that spreads over the link graph.

Rules decide the pages they fit, and make their hosts seeds. All other pages follow their host, judged by personalised
PageRank over the links between hosts. A surfer on a random page of a host follows one of its links to other hosts:

- Trust starts at the seeds with allowed pages and flows along the links. A host shares its trust among the hosts that
  its pages link to.
- Distrust starts at the seeds with blocked pages and flows back against the links, because a site answers for what it
  links to. A host takes it over in proportion to its pages with such links: one bad link in 200 pages hardly counts.

Pages without links pass nothing on. Scores do not depend on links between other hosts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.llm.storage import store

DAMPING = 0.85
TOLERANCE = 1e-3        # greatest error of a score
BLOCK_MARGIN = 0.5      # a host is blocked when its distrust exceeds its trust by more than this

_LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)


def _fitting(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, with its verdict; else NULL."""
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*(F.when(_fits(r, host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in sorted(rules, key=lambda r: -len(r.host + r.path))), none)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """A verdict for every page: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest fitting rule decides and is named in ``rule``; where none fits, ``rule`` is NULL and the host's
    scores decide. Hosts that no trust or distrust reaches are allowed, and so are pages without a host. NULL in
    ``url`` or ``html`` counts as empty; repeated rows count as pages of their own.
    """
    url, host = F.col(url_col), F.col("host")
    judged = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                          F.col(html_col).alias("html")).withColumn("fit", _fitting(rules, host, F.col("path")))

    allowed, blocked = (F.coalesce((F.col("fit.verdict") == v).cast("double"), F.lit(0.0)) for v in ("allow", "block"))
    hosts = store(judged.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.avg(allowed).alias("trust_seed"), F.avg(blocked).alias("distrust_seed")), "url-trust")

    # A page shares itself among the hosts it links to. What it links to matters for distrust only if no rule decides it.
    linked = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINKED_HOST)), lambda to: F.translate(to, _UPPER, _LOWER)))
    links = (judged.where("host <> ''").select("host", (1 - blocked).alias("sound"), (1 - allowed - blocked).alias("open"),
                                               F.array_remove(linked, host).alias("linked"))
             .select("host", "sound", "open", F.size("linked").alias("n"), F.explode("linked").alias("to"))
             .groupBy("host", "to").agg(F.sum(F.col("sound") / F.col("n")).alias("sound"), F.sum(F.col("open") / F.col("n")).alias("open"))
             .join(hosts, "host").select("host", "to", (F.col("sound") / F.col("pages")).alias("gives"),
                                         (F.col("open") / F.col("pages")).alias("takes")))
    links = store(links, "url-trust")

    # Linked hosts without pages of their own count as their front page.
    unseen = (links.select(F.col("to").alias("host")).distinct().join(hosts, "host", "left_anti")
              .withColumn("fit", _fitting(rules, host, F.lit("/")))
              .select("host", allowed.alias("trust_seed"), blocked.alias("distrust_seed")))
    scores = spread_trust(hosts.drop("pages").unionByName(unseen), links)
    distrusted = F.coalesce(F.col("distrust") - F.col("trust") > BLOCK_MARGIN, F.lit(False))
    return (judged.drop("html").join(scores, "host", "left").select(
        "id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))


def spread_trust(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host: ``host``, ``trust``, ``distrust``.

    ``hosts`` has ``host`` and its own ``trust_seed`` and ``distrust_seed``, from 0 to 1. ``links`` (a stored table) has
    ``host``, ``to``, ``gives``, the share of the trust of ``host`` that goes to ``to``, and ``takes``, the share of the
    distrust of ``to`` that comes back. The shares of a host add up to 1 at most.

    In each round every host passes on, damped, what reached it in the round before, until what is still under way
    cannot change a score by more than ``TOLERANCE``.
    """
    seeds = store(hosts, "url-trust")
    moving = seeds.withColumnsRenamed({"trust_seed": "trust", "distrust_seed": "distrust"})
    total = moving
    # Distrust under way shrinks by the damping in each round. So does the sum of all trust, and no host has more than that.
    sum_of_trust, most_distrust = moving.agg(F.sum("trust"), F.max("distrust")).first()
    left = max(sum_of_trust or 0.0, most_distrust or 0.0)
    for _ in range(math.ceil(math.log(max(left / TOLERANCE / (1 - DAMPING), 1)) / -math.log(DAMPING))):
        given = links.join(moving, "host").select(F.col("to").alias("host"), (F.col("gives") * F.col("trust")).alias("trust"),
                                                  F.lit(0.0).alias("distrust"))
        taken = links.join(moving.withColumnRenamed("host", "to"), "to").select(
            "host", F.lit(0.0).alias("trust"), (F.col("takes") * F.col("distrust")).alias("distrust"))
        moving = store(given.unionByName(taken).groupBy("host").agg(
            (DAMPING * F.sum("trust")).alias("trust"), (DAMPING * F.sum("distrust")).alias("distrust"))
            .where("trust > 0 or distrust > 0"), "url-trust")
        under_way = moving.agg(F.sum("trust"), F.max("distrust")).first()
        if under_way[0] is None:        # nothing moves any more
            break
        total = store(total.unionByName(moving).groupBy("host").agg(
            F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")), "url-trust")
        if max(under_way) * DAMPING / (1 - DAMPING) < TOLERANCE:
            break
    return total

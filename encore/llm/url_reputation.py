"""URL filters: fixed rules first, then the reputation of a host among labelled pages.

A host with few labelled pages says little by itself, so its share of good pages is shrunk
towards that of its registered domain, the domain's towards that of its suffix, and the
suffix's towards that of all pages. How strongly is estimated from how much the groups of each
level differ (beta-binomial priors). A host is blocked only if even the upper bound of its
posterior stays below the share asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://`` or for null."""
    rest = F.when(F.instr(F.col(url), "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_for(rules: list[tuple[str, str, str]], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest of the rules (verdict, host, path) that fits a page, and its verdict; null if none does.

    A rule holds for its host and all subdomains, for paths that start with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):  # later ones win
        fits = ((F.col(host) == own) | F.col(host).endswith("." + own)) & F.col(path).startswith(start)
        rule, verdict = F.when(fits, own + start).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame) -> float:
    """Prior pages behind each group's expected share, by the method of moments.

    Groups hold ``n`` labelled pages, ``good`` of them good, and the ``expected`` share.
    """
    row = groups.where("n > 0 AND expected > 0 AND expected < 1").selectExpr(
        "sum(pow(good - n * expected, 2) / (expected * (1 - expected))) AS spread", "sum(n) AS n", "sum(n * (n - 1)) AS pairs").first()
    alike = (row.spread - row.n) / row.pairs if row.pairs else 0.0
    return 1 / min(max(alike, 1e-3), 0.5) - 1


def host_reputation(pages: DataFrame, host: str = "host", good: str = "good", least: float = 0.5, width: float = 1.64) -> DataFrame:
    """``(host, share, upper, verdict)`` for every host of ``pages``.

    ``good`` is 1 or 0 for labelled pages and null for others. ``share`` is the posterior mean
    and ``upper`` its bound, ``width`` standard deviations above; the verdict is block if that
    is below ``least``, else allow. Without any labels, every host has share one half.
    """
    name = F.col("host")
    two = F.substring_index(name, ".", -2)
    suffix = F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(name, ".", -3)).otherwise(two)
    hosts = pages.groupBy(F.col(host).alias("host")).agg(F.count(good).alias("n"), F.coalesce(F.sum(good), F.lit(0)).alias("good")) \
        .withColumns({"domain": domain, "suffix": suffix}).checkpoint(eager=True)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    share = F.lit((total.good + 1) / (total.n + 2) if total.n else 0.5)
    above = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("expected", share)
    for level, parent in (("domain", "suffix"), ("host", "domain")):
        prior = _strength(above)
        means = above.select(parent, ((F.col("good") + prior * F.col("expected")) / (F.col("n") + prior)).alias("expected"))
        below = hosts if level == "host" else hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        above = below.join(means, parent)
    prior = _strength(above)
    a, b = F.col("good") + prior * F.col("expected"), F.col("n") - F.col("good") + prior * (1 - F.col("expected"))
    upper = a / (a + b) + width * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return above.select("host", (a / (a + b)).alias("share"), upper.alias("upper")) \
        .withColumn("verdict", F.when(F.col("upper") < least, "block").otherwise("allow"))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", good: str = "good", **bound: float) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to every page.

    Columns of these names are replaced. Pages without a host share the empty one.
    """
    host, path = host_and_path(url)
    parsed = pages.withColumns({"host": host, "path": path})
    rule, verdict = rule_for(rules)
    found = host_reputation(parsed, good=good, **bound).select("host", F.col("verdict").alias("_by_host"))
    return parsed.withColumns({"rule": rule, "verdict": verdict}).join(found, "host", "left") \
        .withColumn("verdict", F.coalesce("verdict", "_by_host")).drop("_by_host")

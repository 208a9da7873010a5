"""URL filters: allow and block rules first, then the reputation of the page's host.

A host's share of good pages is estimated from labelled pages.  Hosts with few
labels borrow from their registered domain, domains from their suffix, and
suffixes from all pages: each level's beta prior has the mean of the level
above, and a strength fitted to how much the level's shares really differ.  A
host is blocked once even the upper bound of its posterior is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")
#: Suffixes of more than one label under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "co.jp", "com.br", "co.in", "co.nz")
#: Lowest accepted share of good pages, and the posterior deviations granted to a host.
MIN_GOOD, DEVIATIONS = 0.5, 1.645


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty without a ``://``."""
    at = F.instr(F.coalesce(F.col(url), F.lit("")), "://")
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": path})


def numbered_document() -> Column:
    """The document that a page shows: the last number of ``path``, null if there is none."""
    return F.regexp_extract("path", r"([0-9]+)[^0-9]*$", 1).try_cast("long")


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none fits.

    ``rules`` maps host and path prefix, written together, to ``allow`` or
    ``block``.  A rule also fits all subdomains of its host.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the last to wrap the others is looked at first
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _with_domain(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    long = (F.size(labels) > 1) & two.isin(*LONG_SUFFIXES)
    suffix = F.when(long, two).otherwise(F.element_at(labels, -1))
    last = F.least(F.size(labels), F.when(long, 3).otherwise(2))
    return hosts.withColumns({"suffix": suffix, "domain": F.array_join(F.slice(labels, -last, last), ".")})


def shrunk(level: DataFrame, mean: str) -> DataFrame:
    """Replace ``mean``, the prior's, by the posterior's and add its weight, given n and good.

    The prior's strength comes from the squared differences between the
    level's counts and what the prior expects, beyond binomial noise.
    """
    m = F.col(mean)
    noise = m * (1 - m)
    extra, pairs = level.agg(F.sum((F.col("good") - F.col("n") * m) ** 2 - F.col("n") * noise),
                             F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
    alike = min(max((extra or 0.0) / pairs if pairs else 0.0, 1e-3), 0.9)  # correlation inside one member
    strength = 1 / alike - 1
    return (level.withColumn("weight", F.col("n") + strength)
            .withColumn(mean, (F.col("good") + strength * m) / F.col("weight")))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages for each host.

    ``outcomes`` has a row per page: ``host`` and ``good`` (boolean, null if
    not labelled).  Returns host, suffix, domain, labelled pages ``n``,
    ``good``, ``posterior`` and its ``upper`` bound.  Without any label all
    hosts get 1/2.  Counts are summed per host before anything is joined.
    """
    counts = _with_domain(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good")))
    counts = counts.withColumn("_all", F.lit(0))
    n, good = counts.agg(F.sum("n"), F.sum("good")).first()
    above = None
    for level, key in zip(LEVELS, ("_all", "suffix", "domain")):
        own = counts.groupBy(*dict.fromkeys([key, level])).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            own = own.withColumn("posterior", F.lit(((good or 0) + 1) / ((n or 0) + 2)))
        else:
            own = own.join(above, key)
        found = shrunk(own, "posterior")
        above = found.select(level, "posterior")
    spread = F.sqrt(F.col("posterior") * (1 - F.col("posterior")) / (F.col("weight") + 1))
    return found.select("host", "domain", "n", "good", "posterior",
                         F.least(F.lit(1.0), F.col("posterior") + DEVIATIONS * spread).alias("upper"))


def filter_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], page_id: str = "page_id",
                url: str = "url", min_good: float = MIN_GOOD, document: str | None = None) -> DataFrame:
    """(id, host, path, rule, verdict, posterior, upper) of every page.

    ``labels`` has the id column and a boolean ``good``; it may lack pages.
    If ``document`` names a column of ``labels``, labels belong to documents
    instead, and a page's document is the last number in its url's path.
    The longest rule that fits decides; other pages are blocked if their
    host's upper bound is below ``min_good``.  A null url or one without
    ``://`` has the empty host, which is judged like any other.
    """
    parts = with_url_parts(pages.select(page_id, url), url).drop(url)
    key = document or page_id
    known = labels.where("good is not null").select(key, "good")
    shown = numbered_document() if document else F.col(page_id)
    hosts = host_reputation(parts.select("host", shown.alias(key)).join(known, key, "left"))
    rule, verdict = matching_rule(rules)
    own = F.when(F.col("upper") < min_good, "block").otherwise("allow")
    return (parts.join(hosts.select("host", "posterior", "upper"), "host", "left")
            .select(page_id, "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"),
                    "posterior", "upper"))

"""Judge URLs by rules, and where no rule speaks by their host's reputation.

Some pages have a known outcome, good or bad. A host with few of them tells
little, so its rate of bad pages is shrunk towards that of its registered
domain, that towards its suffix's, and that towards the rate of all pages. The
weight of each prior is estimated from how much the groups below it really
differ (beta-binomial, by moments). A host is blocked when even the lower
bound of its posterior rate is high.

Null URLs and URLs without ``://`` have an empty host and path; they share the
reputation of the empty host. Every row gets a verdict, repeated ids included.
Null outcomes count as unknown.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import read, stage


class UrlRule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
#: Share of bad pages that a host must exceed, for sure, to be blocked.
MOST_BAD = 0.5
#: Standard deviations between the posterior mean and its lower bound.
CAUTION = 1.645
#: Prior weights stay within these numbers of pages.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 200.0
#: Words among which repeated ones are counted; in longer stretches, prose repeats most of its words too.
STRETCH = 2000
#: Repeated passages are told by windows of so many words.
WINDOW = 5
#: Suffixes of two parts under which domains are registered.
LONG_SUFFIX = r"(?:co|com|net|org|gov|edu|ac)\.[a-z]{2}"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path, both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits ``host`` and ``path``; null if none does."""

    def fits(rule: UrlRule) -> Column:
        on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        return on_host & F.startswith("path", F.lit(rule.path))

    by_length = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    text = F.coalesce(*[F.when(fits(r), F.lit(r.host + r.path)) for r in by_length])
    verdict = F.coalesce(*[F.when(fits(r), F.lit(r.verdict)) for r in by_length])
    return text, verdict


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; an address or single name is its own domain."""
    bare = F.regexp_replace(host, r":[0-9]*$", "")
    suffix = F.regexp_extract(bare, rf"(?:^|\.)({LONG_SUFFIX}|[^.]+)$", 1)
    domain = F.regexp_extract(bare, rf"([^.]+\.(?:{LONG_SUFFIX}|[^.]+))$", 1)
    return F.when(domain == "", bare).otherwise(domain), suffix


def _shrunk(groups: DataFrame, level: str, parent: str) -> DataFrame:
    """Adds ``rate`` to ``groups`` (level, parent, pages, bad, parent_rate): the posterior
    mean under a prior around the parent's rate, and ``weight``, that of the posterior.

    The prior's weight follows from the spread of the groups' rates around
    their parents' beyond what chance explains.
    """
    rate = F.col("parent_rate")
    chance = rate * (1 - rate)
    square = F.pow(F.col("bad") / F.col("pages") - rate, 2)
    fit = groups.where("pages > 0").agg(
        F.sum(F.col("pages") * chance).alias("chance"),
        F.sum(F.col("pages") * square).alias("spread"),
        F.sum(chance).alias("noise"),
        F.count("*").alias("n"),
    )
    between = (F.col("spread") - F.col("noise")) / F.col("chance")
    weight = F.when(between > 0, 1 / between - 1).otherwise(MOST_WEIGHT)
    fitted = fit.select(F.coalesce(F.least(F.greatest(weight, F.lit(LEAST_WEIGHT)), F.lit(MOST_WEIGHT)), F.lit(MOST_WEIGHT)))
    prior = fitted.scalar()
    return groups.withColumn("prior", prior).select(
        level,
        *([parent] if parent else []),
        "pages",
        "bad",
        (F.col("pages") + F.col("prior")).alias("weight"),
        ((F.col("bad") + F.col("prior") * rate) / (F.col("pages") + F.col("prior"))).alias("rate"),
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, pages, bad, rate, lower) from ``outcomes`` (host, bad): ``bad`` is 1, 0 or null.

    Hosts without known outcomes keep the reputation of their domain.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stage(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "pages", "bad"), "hosts")
    total = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total)
    overall = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("pages"), F.lit(0)) + 10)).alias("r"))

    known = _shrunk(suffixes.withColumn("parent_rate", overall.scalar()), "suffix", "")
    above = known.select("suffix", F.col("rate").alias("parent_rate"))
    known = _shrunk(domains.join(above, "suffix"), "domain", "suffix")
    above = known.select("domain", F.col("rate").alias("parent_rate"))
    known = _shrunk(hosts.join(above, "domain"), "host", "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return known.select("host", "pages", "bad", "rate", F.greatest(F.lit(0.0), F.col("rate") - CAUTION * deviation).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate) for every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) says which pages turned out bad.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.select(F.col("page_id").alias("_id"), F.col("bad").cast("int").alias("bad"))
    seen = parsed.select("page_id", "host").join(known, F.col("page_id") == F.col("_id"), "left")
    reputation = host_reputation(seen.select("host", "bad")).select(F.col("host").alias("_host"), "rate", "lower")
    rule, verdict = matching_rule(rules)
    judged = parsed.join(reputation, F.col("host") == F.col("_host"), "left")
    own = F.when(F.col("lower") > MOST_BAD, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), F.col("rate").alias("bad_rate")
    )


def _mostly_repeats(words: Column) -> Column:
    """Whether over 80 % of the words, or of the windows of WINDOW words, occurred before.

    Words are compared within stretches of STRETCH words, the last of which
    ends with the page, so the share does not grow with the page's length.
    """
    size = F.size(words)

    def repeated(found: Column) -> Column:
        return F.size(found) - F.size(F.array_distinct(found))

    last = F.greatest(size - STRETCH, F.lit(0))
    starts = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / STRETCH).cast("int"), F.lit(1)), lambda i: F.least(i * STRETCH, last))
    in_stretches = F.aggregate(starts, F.lit(0), lambda sum_, start: sum_ + repeated(F.slice(words, start + 1, STRETCH)))
    windows = F.transform(
        F.slice(words, 1, F.greatest(size - WINDOW + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW))),
    )
    often = in_stretches > 0.8 * F.least(size, F.lit(STRETCH)) * F.size(starts)
    return F.when(size > 0, often | (repeated(windows) > 0.8 * F.size(windows))).otherwise(False)


def junk_pages(pages: DataFrame) -> DataFrame:
    """(page_id, bad): pages (page_id, html) whose paragraphs are mostly marks, capitals or repeats.

    Pages without enough text to tell have no outcome.
    """
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(F.regexp_replace(html, r"(?s)<(script|style|nav)\b.*?</\1>", " "), r"<[^>]*>", " ")
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    size = F.size("words")
    marked = F.size(F.filter("words", lambda w: w.rlike(r"[*#$%|!]{1,}$|&amp;&amp;$")))
    shouted = F.size(F.filter("words", lambda w: w.rlike(r"^\p{Lu}{4,}")))
    bad = (marked > 0.4 * size) | (shouted > 0.4 * size) | _mostly_repeats(F.col("words"))
    return pages.select("page_id", words.alias("words")).select("page_id", F.when(size >= 20, bad.cast("int")).alias("bad"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged; a page's outcome is whether its text is junk."""
    pages = read(spark, tables_dir, "pages", "page_id", "url", "html")
    return judge_urls(pages, junk_pages(pages))

"""URL filtering with pattern rules that are looked up by their rarest word."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

#: Rules for parts of hosts and paths: a host, then a path that the url's path starts with.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Kinds of unwanted sites: a regular expression for host and path, and the
#: words that every address it fits has.
TOPIC_RULES = [
    (r"^[^/]*\bcasino\b", ["casino"]),
    (r"^[^/]*\bfree-bets?\b", ["free"]),
    (r"^[^/]*\b(cheap|online)-pills\b", ["pills"]),
    (r"^[^/]*\bads-track", ["ads"]),
    (r"^[^/]*\badult\b", ["adult"]),
    (r"^[^/]*\bpayday-loans?\b", ["payday"]),
]

WORD = r"[\p{L}\p{N}]+"


def _lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host, A-Z lower-cased, and its path; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = _lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rules(rules: DataFrame) -> DataFrame:
    """Turn ``rule`` (``host/path``) and ``verdict`` into patterns.

    A rule fits its host and all its subdomains, if the path starts as the
    rule's does. A path's last, perhaps unfinished, part is no literal word.
    """
    cut = F.instr("rule", "/")
    host = F.when(cut > 0, F.substring("rule", F.lit(1), cut - 1)).otherwise(F.col("rule"))
    path = F.when(cut > 0, F.substring("rule", cut, F.length("rule"))).otherwise(F.lit(""))
    quoted = lambda text: F.concat(F.lit(r"\Q"), text, F.lit(r"\E"))
    end = F.when(cut > 0, F.lit("")).otherwise(F.lit("(?=/|$)"))
    return rules.select(
        "rule", "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted(host), end, quoted(path)).alias("pattern"),
        F.regexp_extract_all(_lower(F.concat(host, F.regexp_replace(path, r"[^/]*$", ""))), F.lit(WORD), 0)
        .alias("words"))


def default_rules(pages: DataFrame) -> DataFrame:
    """:data:`SITE_RULES` and :data:`TOPIC_RULES` as one table of pattern rules."""
    one = pages.sparkSession.range(1)
    sites = one.select(F.explode(F.create_map(*[F.lit(x) for item in SITE_RULES.items() for x in item]))
                       .alias("rule", "verdict"))
    topics = one.select(F.inline(F.array(*[
        F.struct(F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"),
                 F.lit(pattern).alias("pattern"), F.array(*map(F.lit, words)).alias("words"))
        for pattern, words in TOPIC_RULES])))
    return site_rules(sites).unionByName(topics)


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Judge every page's url.

    ``rules`` has ``rule``, ``verdict``, ``pattern`` (a regular expression for
    host and path) and ``words``, which any address it fits has as whole words.
    Each rule is indexed by the one of its words that fewest urls have. A url's
    words fetch its candidate rules, and only their patterns run on it. Rules
    without a word are tried on every url.

    The longest fitting named rule decides; else the url is blocked if an
    unnamed rule that blocks fits, and allowed otherwise. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, one row per
    row of ``pages``. Urls that are null or have no ``://`` are allowed.
    """
    rules = default_rules(pages) if rules is None else rules
    host, path = host_and_path(F.col("url"))
    # Each url is judged once, however many pages have it.
    urls = pages.select(F.col(url).alias("url")).where(F.contains("url", F.lit("://"))).distinct()
    words = urls.select("url", F.concat(host, path).alias("address")).select(
        "url", "address", F.explode(F.array_union(F.array(F.lit("")), F.regexp_extract_all(
            _lower(F.col("address")), F.lit(WORD), 0))).alias("word"))

    literal = rules.select("*", F.explode(F.when(F.size("words") > 0, F.col("words"))
                                          .otherwise(F.array(F.lit("")))).alias("word"))
    common = words.join(literal.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("urls"))
    index = literal.join(common, "word").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("word", F.struct("urls", "word")).alias("word"))

    fits = words.join(index, "word").where(F.rlike("address", F.col("pattern")))
    named = F.col("rule").isNotNull()
    judged = fits.groupBy("url").agg(
        F.max(F.when(named, F.struct(F.length("rule").alias("size"), "rule", "verdict"))).alias("best"),
        F.max(~named & (F.col("verdict") == "block")).alias("unwanted"))
    verdict = F.coalesce(F.col("best.verdict"), F.when(F.col("unwanted"), "block"), F.lit("allow"))
    return (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).join(judged, "url", "left")
            .select("page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
                    verdict.alias("verdict")))

"""Judge URLs by lists of canonical URLs, with DataFrame functions only.

A listed URL is a host and a path; it fits that host and its subdomains where the
path starts with the listed one. Every URL has a few candidates: its host and
parent domains, each with the beginnings of its path. A blocked Bloom filter of the
listed URLs drops nearly all candidates that aren't listed; those it passes are
looked up exactly, which removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8                           # 64-bit words of a filter block; each key sets one bit in every word
KEYS_PER_BLOCK = 32                 # 16 bits for each key

LISTED = ("host", "path", "verdict", "priority")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What stands between the host and the next ``?`` or ``#``; empty without ``://``."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.regexp_extract(F.substr(url, at + 3), pattern, 1)).otherwise("")


def filter_words(key: Column) -> list[Column]:
    """The bit that a key sets in each word of its block."""
    bits = F.xxhash64(F.lit("bits"), key)
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(WORDS)]


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table with a column of URLs.

    ``listed`` has ``host``, ``path``, ``verdict`` and ``priority``. Of the listed URLs that
    fit, the one of highest priority decides, then the longest, then the one with the
    longest host, then the last by verdict. ``rule`` is its host and path; both are
    null for a URL that no listed one fits.

    Each distinct URL is judged once, so one that many rows share costs no more.
    Spark sends the filter and the list to all tasks only while they are small by
    its own limit, and shuffles otherwise. Null URLs and those without ``://`` have
    an empty host and path and fit nothing, as does an empty list. All rows and
    other columns are kept; columns named as an output are replaced."""
    listed = listed.select(*LISTED).filter("host is not null and path is not null").distinct()
    listed = listed.withColumn("key", F.concat("host", "path"))
    count, lengths = listed.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    blocks = max(1, -(-count // KEYS_PER_BLOCK))
    bloom = listed.select(block_of(F.col("key"), blocks).alias("block"),
                          *[w.alias(f"w{k}") for k, w in enumerate(filter_words(F.col("key")))])
    bloom = bloom.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)])

    urls = pages.select(F.col(url).alias("url")).filter(F.col(url).isNotNull()).distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"),
                                  lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = urls.filter("host != ''").select("url", "host", "path", F.explode(domains).alias("domain"))
    candidates = candidates.select("url", "domain", F.explode(starts).alias("start"))
    candidates = candidates.select("url", "domain", "start", F.concat("domain", "start").alias("key"))

    possible = candidates.withColumn("block", block_of(F.col("key"), blocks)).join(bloom, "block")
    for k, word in enumerate(filter_words(F.col("key"))):
        possible = possible.filter(F.col(f"w{k}").bitwiseAND(word) != 0)
    found = possible.select("url", F.col("domain").alias("host"), F.col("start").alias("path")).join(listed, ["host", "path"])
    best = found.groupBy("url").agg(F.max(F.struct(
        "priority", F.length("key").alias("n"), F.length("host").alias("m"), "verdict", "key")).alias("best"))
    best = best.select(F.col("url").alias("_judged_url"), F.col("best.key").alias("_rule"),
                       F.col("best.verdict").alias("_verdict"), F.col("best.priority").alias("_priority"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "priority")]
    return pages.join(best, F.col(url) == F.col("_judged_url"), "left").select(
        *kept, F.coalesce(url_host(F.col(url)), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col(url)), F.lit("")).alias("path"),
        F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict"), F.col("_priority").alias("priority"))

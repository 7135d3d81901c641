"""URL verdicts from host rules and a list of unwanted URLs.

The list is folded into a blocked Bloom filter: one 64-bit word per block, with
a few bits set per listed URL. The filter has a fixed largest size, so it can be
sent to every executor. URLs that it lets through as possible hits are looked up
in the list itself, which removes the false positives.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter at most (one long each); a longer list only means more exact look-ups.
MAX_BLOCKS = 1 << 18
_BITS_PER_URL = 4


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and path without closing slashes: how listed URLs are compared."""
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """(rule as host and path, its verdict) of the longest rule that fits, else nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    spread = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    bits = F.lit(0).cast("long")
    for i in range(_BITS_PER_URL):
        at = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", one, at))
    return bits


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of column ``key`` of ``listed``: ``block`` and its 64-bit ``word``."""
    return listed.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages`` (page_id, url).

    A fitting rule decides; otherwise URLs in ``listed`` (column url) are blocked
    and all others allowed. Null URLs, and URLs without ``://``, have an empty
    host and path, fit no rule and are allowed; null and repeated entries of
    ``listed`` have no effect. Repeated pages are each judged.
    """
    keys = listed.select(canonical_url(F.col("url")).alias("key")).where("key != ''").distinct()
    blocks = min(MAX_BLOCKS, 1 << max(4, math.ceil(math.log2(keys.count() / 4 + 1))))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"), canonical_url(F.col("url")).alias("key"))
    probed = (
        rows.withColumn("block", _block(F.col("key"), blocks))
        .join(F.broadcast(bloom_filter(keys, blocks)), "block", "left")
        .withColumn("possible", F.coalesce(F.col("word").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")), F.lit(False)))
    )
    open_question = F.col("possible") & F.col("ruled").isNull()
    settled = probed.where(~open_question).withColumn("verdict", F.coalesce("ruled", F.lit("allow")))
    looked_up = probed.where(open_question).join(keys.withColumn("listed", F.lit(True)), "key", "left")
    looked_up = looked_up.withColumn("verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    wanted = ["page_id", "host", "path", "rule", "verdict"]
    return settled.select(wanted).unionByName(looked_up.select(wanted))

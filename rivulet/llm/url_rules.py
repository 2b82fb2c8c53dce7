"""Blocks or allows URLs by rules on hosts and the beginnings of paths.

Each URL is expanded into expressions: every suffix of its host that begins at
a label, combined with every folder its path lies in.  A rule is filed under
one such expression.  Expressions meet rules in an equi-join on the first bytes
of their SHA-256 digests; equal full digests and the rule's whole path then
confirm a match, and the longest matching rule decides.

Pages share hosts, and no rule looks further into a path than the longest rule
does.  So only the distinct pairs of host and beginning of path are expanded,
however many pages a host has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_keys

# Hexadecimal digits of a digest that the join compares first.
SHORT = 8

ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    plain = F.regexp_extract(after, r"^[^?#]*", 0)
    host = F.substring_index(plain, "/", 1)
    return _lower(host), F.substring(plain, F.char_length(host) + 1, F.char_length(plain))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder).cast("binary"), 256)


def _folder(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.substring(path, F.lit(1), F.char_length(path) - F.char_length(F.substring_index(path, "/", -1)))


def _expressions(sites: DataFrame, most_labels: int, most_folders: int) -> DataFrame:
    """``sites`` once for each expression of its ``host`` and ``head`` that a rule could be filed under, as its ``digest``."""
    count = lambda c, sign: F.char_length(c) - F.char_length(F.replace(F.col(c), F.lit(sign), F.lit("")))
    upto = lambda n, most: F.sequence(F.lit(1), F.least(n, F.lit(most)))
    hosts = sites.withColumn("labels", F.explode(upto(count("host", ".") + 1, most_labels)))
    # Folder 0 is the empty path, which only rules without a path use.
    folders = hosts.withColumn("folder", F.explode(F.concat(F.array(F.lit(0)), F.when(count("head", "/") > 0, upto(count("head", "/"), most_folders)).otherwise(F.array().cast("array<int>")))))
    suffix, folder = F.expr("substring_index(host, '.', -labels)"), F.when(F.col("folder") == 0, "").otherwise(F.concat(F.expr("substring_index(head, '/', folder)"), F.lit("/")))
    return folders.withColumn("digest", _digest(suffix, folder)).drop("labels", "folder")


def url_verdicts(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """What the rules say about every row of ``pages``.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  A rule fits its host and all hosts below it where the URL's
    path starts with the rule's.  The longest fitting rule wins; of equally
    long ones that with the longer host, then ``block``.  Rules with a null or empty host
    or a null verdict are ignored; a null path is empty.

    Returns the id, ``host``, ``path``, ``rule`` (host and path of the rule
    that decides, else null) and ``verdict`` (``otherwise`` without a rule).
    Null URLs have an empty host.  Repeated rows stay; other columns are ignored.
    """
    rules = rules.select(_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    rules = rules.where("rule_host != '' and verdict is not null")
    rules = saved(rules.withColumn("full", _digest(F.col("rule_host"), _folder(F.col("rule_path")))), "rules")
    slashes = F.char_length("rule_path") - F.char_length(F.replace(F.col("rule_path"), F.lit("/"), F.lit("")))
    labels = F.size(F.split("rule_host", r"\."))
    longest = rules.agg(*[F.coalesce(F.max(c), F.lit(least)) for c, least in ((F.char_length("rule_path"), 0), (labels, 1), (slashes, 1))]).first()

    host, path = host_and_path(F.col(url))
    pages = pages.select(page_id, host.alias("host"), path.alias("path")).withColumn("head", F.substring("path", 1, longest[0]))
    sites = saved(pages.select("host", "head").distinct(), "sites")
    keys = small_keys(rules.withColumn("short", F.substring("full", 1, SHORT)))
    met = _expressions(sites, longest[1], max(longest[2], 1)).withColumn("short", F.substring("digest", 1, SHORT)).join(keys, "short")
    fits = met.where((F.col("digest") == F.col("full")) & F.col("head").startswith(F.col("rule_path")))
    rank = F.struct((F.char_length("rule_host") + F.char_length("rule_path")).alias("length"), F.char_length("rule_host").alias("host"), "verdict", F.concat("rule_host", "rule_path").alias("rule"))
    decided = saved(fits.groupBy("host", "head").agg(F.max(rank).alias("best")), "decided")
    found = pages.join(small_keys(decided), ["host", "head"], "left")
    return found.select(page_id, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))

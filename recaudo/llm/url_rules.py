"""Allow and block rules for URLs, matched by hashed expressions.

A URL is expanded into every pair of a host suffix and a path prefix, so that a
rule fits exactly if it equals one of these expressions.  Rules and expressions
meet on the first bytes of their SHA-256 digest; whole digests then confirm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 4


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host_col: str) -> Column:
    parts = F.split(host_col, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def _path_prefixes(path_col: str, deepest: int) -> Column:
    """The whole path, and all of it up to each of the first ``deepest`` slashes."""
    parts = F.slice(F.split(path_col, "/", deepest + 1), 1, deepest)
    folders = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    return F.array_distinct(F.array_append(F.filter(folders, lambda f: F.col(path_col).startswith(f)), F.col(path_col)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's, which ends in a slash or
    is a whole path.  The longest rule that fits wins; of equally long ones the
    one with the longer host, then ``block`` before ``allow``.  Without a rule,
    ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path and no rule.
    Repeated URLs are judged once, then joined to their rows.  The new columns
    replace input columns of the same name.
    """
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_size"), F.col("verdict").alias("ruling"), F.sha2(F.concat_ws("\n", _lower(F.col("host")), "path"), 256).alias("rule_digest")
    ).where("rule is not null").distinct()
    keyed = keyed.withColumn("short", F.substring("rule_digest", 1, 2 * PREFIX_BYTES))
    # No prefix with more slashes than any rule's path can be a rule's.
    deepest = rules.agg(F.max(F.length("path") - F.length(F.replace("path", F.lit("/"))))).first()[0] or 1
    places = pages.select(host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path")).distinct()
    hosts = places.select("*", F.explode(_host_suffixes("host")).alias("suffix"))
    expressions = hosts.select("host", "path", "suffix", F.explode(_path_prefixes("path", deepest)).alias("prefix"))
    expressions = expressions.select("host", "path", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("digest"))
    near = expressions.join(keyed, F.substring("digest", 1, 2 * PREFIX_BYTES) == F.col("short"))
    rank = F.struct(F.length("rule").alias("size"), "host_size", (F.col("ruling") == "block").alias("blocks"), "rule", "ruling")
    best = near.where("digest = rule_digest").groupBy("host", "path").agg(F.max(rank).alias("best"))
    new = {"host", "path", "rule", "verdict"}
    rows = pages.select(F.struct("*").alias("row"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    joined = rows.join(best, ["host", "path"], "left")
    old = [F.col("row").getField(c).alias(c) for c in pages.columns if c.lower() not in new]
    return joined.select(*old, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.ruling", F.lit(default)).alias("verdict"))

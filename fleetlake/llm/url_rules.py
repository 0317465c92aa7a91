"""Allow and block rules for URLs, by host and path.

Every URL is expanded into the expressions that could name it: each suffix of
its host with each prefix of its path. Expressions and rules meet in an
equi-join on the first bytes of their digests; the whole digest is compared
before a rule counts. All steps are column expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` (starting with ``/``, or empty) and
    ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with the rule's. The longest fitting rule decides; among equally long
    ones the one with the longer host, then the greater verdict in text order.
    Where no rule fits, ``rule`` is null and ``verdict`` is ``default``; that
    holds for null URLs and URLs without ``://`` too, whose host and path are
    empty. Repeated pages each keep their row. Columns of ``pages`` with the four
    added names are replaced. Rules with a null field are ignored.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            F.length("host").alias("host_size"),
            "verdict",
            F.concat("host", F.expr("if(path = '', '/', path)")).alias("rule"),
        ).alias("found"),
        F.length("path").alias("path_size"),
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
    )
    # Path prefixes are cut only at lengths that some rule has: at most as many
    # numbers as the longest rule has characters.
    path_sizes = F.array(*(F.lit(r.path_size) for r in rules.select("path_size").distinct().orderBy("path_size").collect()))
    distinct = pages.select(F.col(url).alias("judged_url")).where(F.col("judged_url").contains("://")).distinct()
    labels = F.split(url_host(F.col("judged_url")), r"\.", -1)
    expressions = (
        distinct.withColumn("labels", labels)
        .withColumn("path_sizes", path_sizes.cast("array<int>"))
        .withColumn("path", url_path(F.col("judged_url")))
        .withColumn("suffix", F.explode(F.expr("transform(sequence(1, size(labels)), n -> array_join(slice(labels, -n, n), '.'))")))
        .withColumn("n", F.explode(F.expr("filter(path_sizes, n -> n <= length(path))")))
        .select("judged_url", F.sha2(F.concat("suffix", F.expr("substring(path, 1, n)")), 256).alias("digest"))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_HEX_DIGITS)
    decided = (
        expressions.join(rules, short(expressions.digest) == short(rules.rule_digest))
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("judged_url")
        .agg(F.max("found").alias("found"))
    )
    added = {
        "host": F.coalesce(url_host(pages[url]), F.lit("")),
        "path": F.coalesce(url_path(pages[url]), F.lit("")),
        "rule": decided.found.rule,
        "verdict": F.coalesce(decided.found.verdict, F.lit(default)),
    }
    kept = [c for c in pages.columns if c not in added]
    return pages.join(decided, pages[url] == decided.judged_url, "left").select(*(pages[c] for c in kept), *(c.alias(n) for n, c in added.items()))

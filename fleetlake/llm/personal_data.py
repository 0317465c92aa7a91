"""Personal data in texts: strict patterns, extended by the contexts they occur in.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. These are the seeds of a bootstrap. Looser patterns find strings that
might be identifiers as well (numbers without a country code, addresses written
with ``[at]``, IPv6 addresses, digit groups of card length). Every seed and
every candidate stands between two words; a word before or after is a lexical
pattern. Patterns and strings form a graph on which confidence is passed back
and forth: a pattern is trusted as far as the strings it surrounds are known to
be identifiers of that kind, and a string as far as the patterns around any of
its occurrences are trusted. Candidates that reach the threshold become spans.

All steps are column expressions and joins; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import Workspace

KINDS = ("email", "ip", "card", "phone")

# Where possessive quantifiers and look-behinds stand, they leave the matches of
# the plain pattern unchanged and keep the search linear on long runs.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![^\s<>(),;:\"])[^\s@<>(),;:\"\[\]]{1,64}+(?:@|\x20?\[at\]\x20?)[^\s@<>(),;:\"\[\]]*+[^\s@<>(),;:\"\[\].]",
    "ip": r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?::{1,2}+[0-9A-Fa-f]{1,4}+){3,7}+(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[\x20./_-]?+[0-9]){12,18}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.-])\(?+[0-9]{2,5}+\)?+(?:[\x20./-]{1,2}+[0-9]{2,5}+){2,4}+(?![0-9A-Za-z.-])",
}
# A character without which a kind cannot occur, to pass over most texts quickly.
NEEDS = {"email": r"@|\[at\]", "ip": r"[0-9]", "card": r"[0-9]{2}|[0-9][ -][0-9]", "phone": r"[0-9]"}

IP_PARTS = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})){3}$"

CONTEXT_CHARACTERS = 60


def _holds(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its place: array of (start, end, found), in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(done: Column, item: Column) -> Column:
        begin = done.at + F.length(item.gap)
        end = begin + F.length(item.found)
        span = F.struct(begin.alias("start"), end.alias("end"), item.found.alias("found"))
        return F.struct(end.alias("at"), F.concat(done.spans, F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, f: F.struct(gap.alias("gap"), f.alias("found")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda done: done.spans)).otherwise(empty)


def strict_spans(text: Column, kind: str) -> Column:
    """Spans of one kind found by its strict pattern: leftmost, not overlapping;
    a match that fails the kind's check is dropped and not tried again."""
    return F.filter(_matches(text, STRICT[kind]), lambda s: _holds(kind, s.found))


def _tagged(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.end.alias("end")))


def _mentions(text: Column, spans: Column, kind: str, seed: bool) -> Column:
    """Spans with the words around them, lower-cased and without punctuation."""
    word = lambda part, pattern: F.lower(F.regexp_extract(part, pattern, 1))

    def mention(s: Column) -> Column:
        before = F.substring(text, F.greatest(s.start - CONTEXT_CHARACTERS, F.lit(0)) + 1, F.least(s.start, F.lit(CONTEXT_CHARACTERS)))
        after = F.substring(text, s.end + 1, F.lit(CONTEXT_CHARACTERS))
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            s.start.alias("start"),
            s.end.alias("end"),
            s.found.alias("found"),
            F.lit(seed).alias("seed"),
            word(before, r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$").alias("before"),
            word(after, r"^[^\p{L}\p{N}]*([\p{L}\p{N}]+)").alias("after"),
        )

    return F.transform(spans, mention)


def find_personal_data(docs: DataFrame, text: str = "text", rounds: int = 3, threshold: float = 0.9, doubt: float = 2.0) -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs``: arrays of (start, kind, end) by
    start and kind, where kind is a position in ``KINDS``, places count characters
    from 0 and ends are exclusive. ``base`` holds the strict patterns' spans and
    ``spans`` also those that the bootstrap discovers, which overlap no other span.

    ``rounds`` is how often confidence is passed over the graph, ``threshold`` the
    confidence a candidate needs, and ``doubt`` the number of unknown strings that
    every pattern is assumed to surround besides those seen, so that rare patterns
    prove little. Null and empty texts have no spans. Repeated rows each get
    theirs. Columns of ``docs`` named ``base`` or ``spans`` are replaced. The text
    column itself is not returned.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    body = F.coalesce(docs[text], F.lit(""))
    kept = [c for c in docs.columns if c not in (text, "base", "spans")]
    scan = docs.select(F.struct(*(docs[c] for c in kept)).alias("row") if kept else F.struct(F.lit(0).alias("none")).alias("row"), body.alias("body"))
    for kind in KINDS:
        none = F.array().cast("array<struct<start:int,end:int,found:string>>")
        present = F.col("body").rlike(NEEDS[kind])
        scan = scan.withColumn(f"s_{kind}", F.when(present, strict_spans(F.col("body"), kind)).otherwise(none))
        scan = scan.withColumn(f"l_{kind}", F.when(present, _matches(F.col("body"), LOOSE[kind])).otherwise(none))
    base = F.array_sort(F.concat(*(_tagged(F.col(f"s_{kind}"), kind) for kind in KINDS)))
    scan = scan.withColumn("base", base)
    apart = lambda s: ~F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end))
    mentions = []
    for kind in KINDS:
        mentions.append(_mentions(F.col("body"), F.col(f"s_{kind}"), kind, True))
        mentions.append(_mentions(F.col("body"), F.filter(f"l_{kind}", apart), kind, False))
    # The texts are read once; what follows works on the spans found in them.
    found = work.store(scan.select(F.expr("uuid()").alias("key"), "row", "base", F.concat(*mentions).alias("mentions")), "found")

    discovered = _discover(found, rounds, threshold, doubt)
    added = discovered.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
    disjoint = F.aggregate(
        "added",
        F.array().cast("array<struct<start:int,kind:int,end:int>>"),
        lambda done, s: F.when(F.exists(done, lambda d: s.start < d.end), done).otherwise(F.concat(done, F.array(s))),
    )
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", disjoint)))
    return found.join(added, "key", "left").select(*(F.col("row")[c].alias(c) for c in kept), "base", spans.alias("spans"))


def _discover(found: DataFrame, rounds: int, threshold: float, doubt: float) -> DataFrame:
    """Candidates whose strings reach the threshold, with the key of their row."""
    mentions = found.select("key", F.explode("mentions").alias("m")).select("key", "m.*")
    around = F.array(F.concat(F.lit("<"), F.col("before")), F.concat(F.lit(">"), F.col("after")))
    # One edge for each pattern and string, with the number of places they meet.
    edges = (
        mentions.withColumn("pattern", F.explode(F.filter(around, lambda p: F.length(p) > 1)))
        .groupBy("kind", "pattern", "found")
        .agg(F.count("*").alias("places"), F.max(F.col("seed").cast("double")).alias("seed"))
    )
    # What a pattern surrounds counts whatever its kind, so a word that precedes
    # everything proves nothing.
    totals = edges.groupBy("pattern").agg(F.sum("places").alias("total"))
    edges = edges.join(totals, "pattern")
    # Patterns that no seed ever meets carry no confidence in the first round.
    trust = edges.withColumn("trust", F.col("seed"))
    for _ in range(rounds):
        patterns = trust.groupBy("kind", "pattern").agg((F.sum(F.col("places") * F.col("trust")) / (F.first("total") + doubt)).alias("precision"))
        strings = (
            edges.join(patterns, ["kind", "pattern"])
            .groupBy("kind", "found")
            .agg(
                F.max("seed").alias("known"),
                (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("precision"), F.lit(1e-12)))))).alias("belief"),
            )
            .select("kind", "found", F.greatest("known", "belief").alias("trust"))
        )
        trust = edges.join(strings, ["kind", "found"])
    chosen = strings.where(F.col("trust") >= threshold).select("kind", "found")
    return mentions.where(~F.col("seed")).join(chosen, ["kind", "found"], "left_semi").select("key", "start", "kind", "end")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == KINDS.index(kind))).cast("long")

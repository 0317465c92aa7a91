"""Spelling variants: words that differ by one letter, and the usual form of each.

Words are compared through an index of grams of variable length. A gram is the start
or the end of a word, written as long as it takes until at most ``SHARED_BY`` words
have it: the dictionary of frequent grams tells where to stop. So common beginnings
and endings give long grams, and no list of the index grows with the vocabulary.

One inserted, deleted or replaced letter can change the grams that reach over it and
no others. Where a word's start and end grams do not overlap, it can change only one
of the two, and near words share the other. Where they do, it can change both if it
falls into the overlap. For those places alone, the word has further grams: itself
with that letter left out.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import Workspace

WORD = r"[A-Za-zÀ-ÿ]+"

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near one that occurs this many times as often.
TIMES_AS_FREQUENT = 5

SHORTEST_GRAM = 3
SHARED_BY = 32


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: ``word, n``.

    A word is a run of Latin letters, with A-Z in lower case. Null texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= least_letters).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    return runs.groupBy(word).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _with_grams(words: DataFrame) -> DataFrame:
    """Add ``head``, the letters in a word's start gram, and ``tail``, those in its end
    gram. Where even the whole word is too common a gram, it is one letter longer."""
    sides = F.array(F.lit("head"), F.lit("tail"))
    lengths = words.select("word", F.explode(sides).alias("side"), F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.length("word"))).alias("letters"))
    gram = F.when(F.col("side") == "head", F.expr("left(word, letters)")).otherwise(F.expr("right(word, letters)"))
    grams = lengths.select("word", "side", "letters", gram.alias("gram"))
    frequent = grams.groupBy("side", "gram").agg(F.count("*").alias("words")).where(F.col("words") > SHARED_BY)
    longest = grams.join(frequent, ["side", "gram"]).groupBy("word").agg(
        *(F.max(F.when(F.col("side") == side, F.col("letters"))).alias(side) for side in ("head", "tail"))
    )
    upto = lambda side: (F.coalesce(side, F.lit(SHORTEST_GRAM - 1)) + 1).alias(side)
    return words.join(longest, "word", "left").select("word", "n", upto("head"), upto("tail"))


def near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter:
    ``word, other, other_n``, each pair in both directions."""
    words = work.store(_with_grams(words), "grams")
    length = F.length("word")
    key = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    whole = key("gap", F.col("word"))
    # Letters that both grams reach over; a letter can be inserted beside any of them.
    first, last = length - F.col("tail") + 1, F.col("head")
    first, last = F.greatest(first, F.lit(1)), F.least(last, length)

    def left_out(place):
        before, after = F.substring("word", F.lit(1), place - 1), F.substring("word", place + 1, length)
        return F.array(key("letter", F.concat(before, F.lit(" "), after)), key("gap", F.concat(before, after)))

    gaps = F.when(first <= last, F.flatten(F.transform(F.sequence(first, last), left_out))).otherwise(F.array())
    keys = F.array(
        key("head", F.when(F.col("head") <= length, F.expr("left(word, head)"))),
        key("tail", F.when(F.col("tail") <= length, F.expr("right(word, tail)"))),
    )
    keys = F.array_distinct(F.concat(keys, F.array(whole), gaps))
    index = words.select("word", "n", F.explode(keys).alias("key")).where("key.text IS NOT NULL")
    a, b = index.select("key", "word"), index.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Words that only have a gap in common with each other are two letters apart.
    meets = (F.col("key.kind") != "gap") | (F.col("key.text") == F.col("word")) | (F.col("key.text") == F.col("other"))
    pairs = a.join(b, "key").where((F.col("word") != F.col("other")) & meets)
    return pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n").distinct()


def _follow(forms: DataFrame, work: Workspace) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words that have a form."""
    now, step = work.store(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        # Every word jumps to where its root points, so chains halve in length.
        jumped = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1
        now = work.store(jumped, f"roots-{step}")
        work.drop(f"roots-{step - 1}")


def spelling_forms(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of the texts with its usual form: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (of equal ones, the first in code-point
    order) if it occurs at least ``TIMES_AS_FREQUENT`` times as often, else null.
    ``root`` is where following the forms ends. ``n_near`` counts the near words.
    Texts without words, null ones and an empty table give no rows. Only ``text`` is read.
    """
    work = Workspace(docs.sparkSession, "spelling")
    words = work.store(count_words(docs, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = near_words(words, work).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= F.col("n") * TIMES_AS_FREQUENT
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    forms = work.store(forms, "forms")
    roots = _follow(forms.where("form IS NOT NULL"), work)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

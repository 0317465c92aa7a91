"""Language identification with bit-sliced Bloom filters of n-grams.

The n-grams that make up at least ``MIN_SHARE`` of a language's sample go into a
Bloom filter. The filters of eight languages share one byte array, a bit per
language, so that one lookup returns every language that contains an n-gram. For
each text the n-grams of each language are counted, corrected for the filter's
rate of false positives, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm import words
from fleetlake.session import small_batches

UNDETERMINED = "und"

GRAM_BYTES = 4
SLOTS = 1 << 20
LOOKUPS = 3
# Shares of one language sum to 1, so that it has at most 1 / MIN_SHARE n-grams.
MIN_SHARE = 2e-5
SAMPLE_ROWS = 2000
# Texts are judged in parts of this size, as a byte takes some 60 bytes on the way.
PART_BYTES = 1 << 20

# Letters keep their byte in lower case; all other ASCII characters are alike.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20
_BLANK = 0x20202020


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts with a letter in them, and each one's text."""
    data, bounds = words.text_bytes(column)
    size = max(len(data) - GRAM_BYTES + 1, 0)
    folded = _FOLDED[data]
    gram = np.zeros(size, np.uint32)
    for k in range(GRAM_BYTES):
        gram = (gram << np.uint32(8)) | folded[k : k + size]
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = (row[:size] == row[GRAM_BYTES - 1 :]) & (gram != _BLANK) if size else np.zeros(0, bool)
    return gram[whole], row[:size][whole]


def _slots(gram: np.ndarray) -> list[np.ndarray]:
    spread = words.mix(gram.astype(np.uint64))
    bits = np.uint64(SLOTS.bit_length() - 1)
    return [(spread >> (bits * np.uint64(k))).astype(np.int64) & (SLOTS - 1) for k in range(LOOKUPS)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.text_slices(batches, size=PART_BYTES):
        gram, row = _grams(part.column("text"))
        names, codes = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        pairs, counts = np.unique((codes[row].astype(np.uint64) << np.uint64(32)) | gram, return_counts=True)
        lang = pa.array(names[(pairs >> np.uint64(32)).astype(np.int64)], pa.string())
        yield pa.RecordBatch.from_arrays([lang, pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


class LanguageFilters:
    """Bloom filters of all languages and their rates of false positives."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.names = sorted(grams)
        self.slices = np.zeros((-(-len(self.names) // 8), SLOTS), np.uint8)
        self.false_rate = np.zeros(len(self.names))
        for k, name in enumerate(self.names):
            bit = np.uint8(1 << k % 8)
            for slot in _slots(grams[name].astype(np.uint32)):
                self.slices[k // 8, slot] |= bit
            self.false_rate[k] = np.mean(self.slices[k // 8] & bit != 0) ** LOOKUPS

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text, the share of its n-grams that each language contains."""
        gram, row = _grams(column)
        total = np.bincount(row, minlength=len(column))
        slots = _slots(gram)
        hits = np.zeros((len(column), len(self.names)))
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for k, table in enumerate(self.slices):
            found = table[slots[0]]
            for slot in slots[1:]:
                found = found & table[slot]
            combined = np.bincount(row * 256 + found, minlength=256 * len(column)).reshape(-1, 256)
            own = hits[:, 8 * k : 8 * k + 8]
            own[:] = (combined @ bits)[:, : own.shape[1]]
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.false_rate) / np.maximum(1 - self.false_rate, 1e-9), 0, 1)


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Fit filters to ``text`` and ``lang``, on at most ``sample_rows`` texts per
    language, drawn at random. Rows without either are ignored."""
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    # Few more rows than needed are drawn first, so that no large language is sorted.
    # The counts have one row per language, fewer than the filters' entries.
    sizes = F.broadcast(rows.groupBy("lang").count())
    drawn = rows.withColumn("draw", F.rand(1)).join(sizes, "lang").where(F.col("draw") * F.col("count") < 1.2 * sample_rows + 50)
    order = Window.partitionBy("lang").orderBy("draw")
    sample = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_rows).select("lang", "text")
    counts = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    grams: dict[str, list[int]] = {}
    with small_batches(labelled.sparkSession):
        for row in counts.select("lang", "gram", share.alias("share")).where(F.col("share") >= MIN_SHARE).toLocalIterator():
            grams.setdefault(row.lang, []).append(row.gram)
    return LanguageFilters({name: np.array(own) for name, own in grams.items()})


def predict_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``.

    ``score`` is the share of the text's n-grams that the language contains, from
    0 to 1. Null texts and texts without a letter are ``und`` with the score 0. A
    letter text too short for an n-gram, or without one that any language
    contains, gets the first language in text order with the score 0; so do all
    ties. Without any learned language every text is ``und``. Only the text is
    looked at. Columns of ``docs`` with the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.names, UNDETERMINED], object)
        for part in words.text_slices(batches, text, PART_BYTES):
            letters = part.column("has_letters").to_numpy(zero_copy_only=False)
            if own.names:
                share = own.shares(part.column(text))
                best = np.where(letters, share.argmax(1), len(own.names))
                score = np.where(letters, share.max(1), 0.0)
            else:
                best, score = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
            columns = [part.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(score)], names=fields.names)

    fields = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    has_letters = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    return docs.select(*kept, has_letters.alias("has_letters")).mapInArrow(predict, fields)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is in fold 2 of ``folds``, dealt by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))

"""One job per operator over a folder of corpus tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontamination, language, language_model, lines, nearest, packing, repeated_passages, url_rules
from fleetlake.llm import near_duplicates as near
from fleetlake.llm import personal_data as personal


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    found = personal.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [personal.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal.span_text(F.col("base")), 256).alias("base_sha256"),
        personal.span_text(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of two words."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    filters = language.learn_languages(docs.where(~language.held_out(F.col("doc_id"), 4)))
    named = docs.select("doc_id", language.held_out(F.col("doc_id"), 4).alias("held_out"), "text")
    return language.predict_language(named, filters).drop("text")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id"), 7))
    model = language_model.train_model(docs.where("NOT held_out"))
    scored = language_model.score_texts(docs, model)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 words seen earlier are removed."""
    left = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line blocks that an earlier one already has."""
    return lines.delete_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in PAGE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")

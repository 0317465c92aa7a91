"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. Every stage but the last returns the columns of the documents table,
with ``n_chars`` brought up to date where a text changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import find_passages
from fleetlake.llm.language import GRAM_BYTES, UNDETERMINED, learn_languages, predict_language
from fleetlake.llm.lines import delete_repeated_lines
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.packing import pack_documents
from fleetlake.session import Workspace

# Texts of a learned language score far above this, others far below it.
LEAST_LANGUAGE_SCORE = 0.25


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the other columns in one, out of the way of the operators."""
    others = (F.col(f"`{c}`") for c in docs.columns if c != "text")
    return docs.select("doc_id", "text", F.struct(*others).alias("other_columns"))


def _unpacked(docs: DataFrame, found: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` as they were, but for those ``changed``."""
    changed = {"text": F.col("text"), **changed}
    column = lambda c: changed[c].cast(docs.schema[c].dataType) if c in changed else F.col("other_columns")[c]
    return found.select(*(column(c).alias(c) for c in docs.columns))


def _with_text(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text found and, if there, its ``n_chars``."""
    return _unpacked(docs, found, n_chars=F.length("text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that ``lang``
    names, and set ``lang`` to the language found. Texts with letters that are too
    short to judge stay as they are. Without any label all texts stay. Null and empty
    texts have no letters; repeated rows stay or go together."""
    filters = learn_languages(docs)
    if not filters.names:
        return docs
    found = predict_language(_packed(docs), filters)
    short = F.octet_length("text") < GRAM_BYTES
    known = (F.col("lang_pred") != UNDETERMINED) & (short | (F.col("score") >= LEAST_LANGUAGE_SCORE))
    lang = F.when(short, F.col("other_columns.lang")).otherwise(F.col("lang_pred"))
    return Workspace(spark, "languages").store(_unpacked(docs, found.where(known), lang=lang), "known")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line blocks that an earlier document has; documents left empty go. Null
    and empty texts have no lines and stay."""
    left = delete_repeated_lines(_packed(docs)).where("n_deleted = 0 OR n_deleted < n_lines")
    return _with_text(docs, left)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group. Null and
    empty texts are like no other and stay."""
    dropped = near_duplicates(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents left empty go. Null
    and empty texts have no passages and stay."""
    found = find_passages(_packed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"), cut=True)
    return _with_text(docs, found.where("n_hit = 0 OR n_hit < n_words"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name)
        if before:
            work.drop(before)
        before = name
    return docs

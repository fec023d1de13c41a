"""From raw documents to packed training sequences, one stored stage after the other.

``run(spark, tables)`` reads ``documents.parquet`` (and ``benchmark.parquet``)
in the tables folder and returns the packed token pieces. Every stage works on
all that the one before it kept, and all but the last return the columns of
documents. Null and empty texts go in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from outlay.llm.decontamination import without_leaks
from outlay.llm.language_id import UNKNOWN, identify_languages, train_language_model
from outlay.llm.line_runs import without_repeated_lines
from outlay.llm.near_duplicates import one_of_each_group
from outlay.llm.packing import packed_pieces, tokenized_pieces
from outlay.llm.queries import TOKENIZER
from outlay.llm.scratch import Scratch

# Below it, the words of a text can't be told to be in any language. Texts in several languages stay.
LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose words are in languages that labelled documents have."""
    found = identify_languages(docs, train_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY)).select("row.*")


def new_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without later copies of repeated lines; documents with nothing left go."""
    found = without_repeated_lines(docs).where(F.rlike("text", F.lit(r"\S")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def one_per_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All remaining documents as token pieces in sequences of one length."""
    return packed_pieces(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_per_group),
    ("benchmark", clean_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    scratch = Scratch(spark, "corpus-pipeline")
    docs, last = spark.read.parquet(f"{tables}/documents.parquet"), None
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables))
        if last is not None:
            scratch.drop(last)
        last = docs
    return docs

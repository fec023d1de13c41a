"""The text operators applied to whole tables, as functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from outlay.llm.decontamination import benchmark_hits
from outlay.llm.fill_in_middle import fill_in_middle, restored_text
from outlay.llm.language_id import identify_languages, train_language_model
from outlay.llm.license_scan import license_blocks
from outlay.llm.line_runs import without_repeated_lines
from outlay.llm.near_duplicates import near_duplicate_groups
from outlay.llm.nearest_vectors import nearest_by_product
from outlay.llm.packing import packed_pieces, tokenized_pieces
from outlay.llm.page_text import rendered_pages
from outlay.llm.piece_encoding import decoded_pieces, encoded_pieces
from outlay.llm.repeated_text import without_repeated_text
from outlay.llm.secret_scan import secret_spans

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of every document, with the places of the phrases."""
    found = license_blocks(_table(spark, tables, "documents"))
    phrases = F.filter("matches", lambda m: m.verbatim)
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")
    starts = F.transform(phrases, lambda m: m.start)
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.share)), F.lit(0.0)).alias("score"),
    )


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the bytes of repeated 400-byte strings."""
    return without_repeated_text(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def held_out() -> Column:
    """A quarter of all documents, which language models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, tables, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    groups = near_duplicate_groups(_table(spark, tables, "documents"), shingle_words=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, by patterns and by character models."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ","
    )
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return secret_spans(_table(spark, tables, "documents")).select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.score.isNull())), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best partners of every 50th vector among all vectors."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding").where(
        # False for infinities and NaN, null for nulls.
        "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", whole.alias("vector"))
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page, laid out in blocks, lists and tables."""
    return rendered_pages(_table(spark, tables, "pages"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packed_pieces(tokenized_pieces(_table(spark, tables, "documents"), tokenizer))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    hits = benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fill_in_middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    moved = fill_in_middle(_table(spark, tables, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as ids of a piece vocabulary, and digests of the ids and of the text they stand for."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    found = decoded_pieces(encoded_pieces(_table(spark, tables, "documents"), model), model)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )

"""Corpus queries over a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (bpe, collocations, exact_dedup, language_model, languages, mixing, packing, passages, quality,
                          search, sharding, similarity_join)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``; splits off held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return similarity_join.near_duplicates(_read(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that near-repeat another passage."""
    return passages.repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard (0 to 15) and slot of each document, with shards of near-equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids and decoded text."""
    return bpe.round_trip(_read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_dedup.mark_copies(_read(spark, folder, "documents").select("doc_id", "text")).drop("row_no")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    return packing.pack(_read(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of each document under the target mix."""
    return mixing.sample_to_mix(_read(spark, folder, "documents"), ["doc_id"]).select(
        "row.doc_id", *mixing.MARGINS, "n_tokens", "probability", "weight", "sampled")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality.judge(_read(spark, folder, "documents"), _read(spark, folder, "labels"), ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learnt from all but a held-out seventh."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    return language_model.score(docs.withColumn("held_out", held_out))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learnt from all but a held-out fifth."""
    docs = _read(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"))
    model = languages.train(docs.filter(~F.col("held_out")))
    return languages.identify(docs.drop("lang"), model).select("doc_id", "held_out", "language.*")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(search.build_index(_read(spark, folder, "documents")), _read(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words per language."""
    return collocations.collocations(_read(spark, folder, "documents"))

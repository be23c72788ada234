"""The text operators applied to the ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.llm import (bytepairs, exact, languages, packing, passages, phrases, quality, sharding, simhash,
                          substrings, toxicity, urls)
from flowload.llm.tables import id_remainder, stored
from flowload.session import read_table

SHARDS = 24
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest identifier of its group."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle=3, max_bits=3)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard of 24 with nearly equal bytes, and its place there."""
    rows = sharding.shard_documents(read_table(spark, source_dir, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                       "virtual_slot")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every text, learned from three quarters of the labelled documents."""
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = languages.fit(docs.where(~F.col("held_out")))
    found = languages.with_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("languages.lang").alias("lang_pred"),
                        F.col("languages.share").alias("score"), "languages.mixture")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, source_dir, "labels"))
    return quality.with_quality(docs, model).select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest identifier."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return exact.with_copies(docs, keep="largest").select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed from every document because a string of 100 bytes around them starts earlier."""
    done = substrings.drop_repeated_substrings(read_table(spark, source_dir, "documents"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and the removed spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs)


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every text's byte-level BPE tokens and of the bytes they decode to."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    tokens = bytepairs.with_decoded(bytepairs.with_token_ids(docs))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every text, learned from four fifths of the labelled documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    scored = toxicity.toxicity(docs, labels)
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "evidence")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's address allowed or blocked, by rules or by the words in it."""
    pages = read_table(spark, source_dir, "pages")
    words = stored(urls.word_counts(pages, "html"), "page-words")
    done = urls.judge_urls(pages.select("page_id", "url"), words, ALLOWED_URLS, BLOCKED_URLS)
    return done.select("page_id", "judged.*")


def common_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, source_dir, "documents").select("text", "lang"))

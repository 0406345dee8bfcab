"""The operators applied to the tables of a data folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (decontamination, divergence, licenses, near_duplicates, packing, pieces, quality, sharding,
                            substrings, topk, urls)
from shopstream.llm.tables import read

SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]


def word_tokenizer() -> str:
    """The JSON text of the word-level BPE tokenizer in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def piece_model() -> bytes:
    """The SentencePiece model in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text that they decode to."""
    decoded = pieces.encode_pieces(read(spark, folder, "documents"), piece_model(), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.audit_sources(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packing.pack(read(spark, folder, "documents"), word_tokenizer())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 with near-equal bytes, equal texts together."""
    return (sharding.shard_documents(read(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return topk.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with their places."""
    scanned = licenses.scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    return licenses.summarise(scanned).select("doc_id", "n_words", "n_base", "first_word", "last_word",
                                              "base_labels", "labels", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return (urls.judge_urls(read(spark, folder, "pages").select("page_id", "url"), SITE_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with those items."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicates.group_near_duplicates(read(spark, folder, "documents"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return (substrings.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = quality.fit(documents, read(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", quality.quality_score(network, F.col("text")).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))

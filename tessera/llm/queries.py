"""The operators applied to the stored ``documents`` table.

Every function takes ``(spark, data_dir)`` and covers the whole table and whole texts. Where
an operator returns texts, spans or lists, these are condensed to digests here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, hidden_markov, mixing, passages, pii, quality, secret_scan, simhash, token_alignment,
                         token_count, toxicity)
from tessera.sources.tables import read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, decoded=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def trained_scorer(spark: SparkSession, data_dir: str) -> toxicity.Scorer:
    """A toxicity scorer that has seen labels of the rows not held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    return toxicity.train(*toxicity.labelled_sample(read_table(spark, data_dir, "documents"), labels))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a network that never saw the held-out fifth's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_texts(docs, trained_scorer(spark, data_dir)).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, counted by kind."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def masked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pii.mask_personal_data(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_count.count_tokens(read_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned without the seventh held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return hidden_markov.score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how common their pairings are."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"))

"""Turn raw documents into a training corpus, one written stage after another.

Toxic documents go, one document of each group of near copies stays, personal data is
replaced by pseudonyms, sources are mixed to their target weights, and the texts are
encoded. Each stage takes (spark, docs, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import bpe, mixing, pii, simhash, toxicity
from tessera.llm.queries import trained_scorer
from tessera.llm.store import stored
from tessera.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more; the scorer learns from the stored labels."""
    return toxicity.score_texts(docs, trained_scorer(spark, data_dir)).where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each near-duplicate group."""
    return simhash.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return pii.mask_personal_data(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode_texts(docs)


STAGES = [("drop toxic documents", drop_toxic), ("drop near copies", drop_near_copies),
          ("mask personal data", mask_personal_data), ("mix sources", mix_sources), ("encode", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

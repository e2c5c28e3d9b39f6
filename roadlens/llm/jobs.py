"""The operators applied to the tables of a folder: ``job(spark, folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (fill_in_middle, language_model, mixing, near_duplicates, packing, rules, sharding,
                          site_quality, token_counts, top_k, toxicity, vector_duplicates, whitening)

TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """A row's fold: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among eight, and among nine."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule ledger and verdict."""
    return rules.judge(_table(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model trained on nine tenths of them."""
    return language_model.score_texts(_table(spark, folder, "documents"), fold(10) == 0)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mixing.mix(_table(spark, folder, "documents")).drop("source")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of word pieces."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     token_counts.vocabulary(vocabulary_file()))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    """A classifier from the labelled documents outside the held-out fold."""
    return toxicity.train(docs, labels.filter(fold(4) != 2))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic."""
    docs = _table(spark, folder, "documents")
    score = toxicity.scorer(train_toxicity(docs, _table(spark, folder, "labels")), docs)
    return (docs.select("doc_id", (fold(4) == 2).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a packed sequence."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  Path(vocabulary_file()).read_text(encoding="utf-8"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text, source and language."""
    labels = _table(spark, folder, "labels").filter(fold(4) != 2)
    return site_quality.score_quality(_table(spark, folder, "documents"), labels)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in a middle, as checksums of the new and the restored text."""
    rows = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's value on each of the 32 largest components, and how well these fit."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained())).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                    F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
                    explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near-duplicates under its label, and its component."""
    return vector_duplicates.vector_classes(_table(spark, folder, "embeddings"))

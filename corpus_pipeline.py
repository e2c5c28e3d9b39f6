"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents with the same columns; the last one returns the
packed pieces. Ids may be null or repeated: stages that join tell rows apart by a
key of their own. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import jobs, mixing, near_duplicates, site_quality, toxicity
from roadlens.llm.packing import pack_documents
from roadlens.llm.tables import settled, written


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose chance of being toxic is under 0.3. Null and empty texts score as a text without n-grams."""
    score = toxicity.scorer(jobs.train_toxicity(docs, _labels(spark, folder)), docs)
    return docs.filter(score(F.col("text")) < jobs.TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their text, source and language together call good. Null texts count as empty."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("_doc"))
    return site_quality.score_quality(rows, _labels(spark, folder), carried=["_doc"]).filter("kept").select("_doc.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    All texts without words, null included, are one class.
    """
    rows = written(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")),
                   "near_duplicates")

    def others() -> DataFrame:
        classes = near_duplicates.duplicate_classes(rows.select("_row", "_doc.text"), id_col="_row")
        named = written(classes.join(rows.select("_row", "_doc.doc_id"), "_row"), "near_duplicates")
        first = (named.groupBy("class_id")
                 .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("_first")))
        return named.select("_row").join(first.select("_first._row"), "_row", "left_anti")

    # Fewer documents go than stay, so their keys are more often small enough to broadcast.
    return rows.join(settled(spark, "near_duplicates", others), "_row", "left_anti").select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice. Texts without words go.

    A document that the budget cuts is taken whole if most of it is.
    """
    return mixing.mixed_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096. A null or empty text is its end token alone."""
    with open(jobs.vocabulary_file(), encoding="utf-8") as file:
        return pack_documents(docs, file.read())


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near_duplicates", drop_duplicates),
          ("mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline_{name}")
    return docs

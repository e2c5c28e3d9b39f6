"""The stages over a small folder of odd tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from roadlens.llm import mixing


def test_stages_keep_columns_and_the_last_one_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        if name == "near_duplicates":
            assert 0.5 * before < docs.count() == docs.select("doc_id").distinct().count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.selectExpr("sum(length)").first()[0] > 0
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 4096").count() == 0


def test_rows_with_null_and_repeated_ids_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = [r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id").collect()]
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id").isin(known), F.col("doc_id"))
                          .when(F.col("doc_id") % 2 == 0, F.lit(-1)))
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_duplicates):
        docs, odd = stage(spark, docs, folder), stage(spark, odd, folder)
        assert odd.count() == docs.count()
        assert odd.filter("doc_id is null").count() > 1 and odd.filter("doc_id = -1").count() > 1
    mixed = corpus_pipeline.mix_sources(spark, odd, folder)
    assert mixed.filter("doc_id is null").count() > 0
    assert mixed.groupBy("text").count().agg(F.max("count")).first()[0] <= 2


def test_stages_take_empty_tables_null_texts_and_any_column_name(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    named = docs.select("*", *[F.lit(7).alias(c) for c in ("_row", "_times", "_key", "id", "site", "size", "_copies")])
    for rows in (named.limit(0), named.filter("doc_id % 10 = 0").withColumn("text", F.lit(None).cast("string")), named):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, folder)
            assert kept.columns == named.columns, name
            assert kept.filter("_row != 7 or _times != 7 or _copies != 7 or size != 7").isEmpty(), name
            assert kept.count() <= 2 * rows.count()
    assert kept.count() > 0


def test_mixed_rows_follow_the_mix(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    taken = {r.doc_id: round(r.taken / r.size) for r in mixing.mix(docs).filter("size > 0").collect()}
    found = {r.doc_id: r["count"] for r in mixing.mixed_rows(docs).groupBy("doc_id").count().collect()}
    assert found == {k: n for k, n in taken.items() if n}

"""The corpus pipeline on the small tables: columns stay, decisions take effect."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_whole_results(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.count() > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.count() == docs.count()
    assert docs.where("text rlike '[0-9a-f]{24}'").count() == 0


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_documents_without_an_id_are_not_lost(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    nameless = docs.where("doc_id % 50 = 1").withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.drop_near_copies(spark, docs.unionByName(nameless).unionByName(nameless), small_dir)
    assert kept.where("doc_id is null").count() == nameless.select("text").distinct().count() > 0


def test_junk_goes_and_clean_documents_stay(spark, check_dir):
    docs, labels = (spark.read.parquet(f"{check_dir}/{name}.parquet") for name in ("documents", "labels"))
    kept = {r.doc_id for r in corpus_pipeline.keep_quality(spark, docs, check_dir).select("doc_id").collect()}
    quality = {r.doc_id: r.quality for r in labels.collect()}
    share = lambda value: sum(i in kept for i, q in quality.items() if q == value) / sum(q == value for q in quality.values())
    assert share(1) > 0.97 and share(0) < 0.1


def test_one_of_each_group_of_near_copies_stays(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, small_dir).select("doc_id").collect()}
    long = docs.where("n_chars > 2000")
    copies = long.withColumns({"doc_id": F.col("doc_id") + 1_000_000, "text": F.concat("text", F.lit(" and a few more words"))})
    after = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs.unionByName(copies), small_dir).select("doc_id").collect()}
    assert copies.count() > 20 and after == before

"""Turn raw documents into packed training batches, stage by stage.

Every stage takes the documents that the stage before kept, as a table, and its decisions
take effect: rejected and repeated documents go, secrets are masked, sources are brought to
their weights. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawave.llm.importance import select_quality
from migrawave.llm.mixing import cyclic_weights, mix
from migrawave.llm.ngram_join import similar_groups
from migrawave.llm.packing import pack
from migrawave.llm.secrets import find_secrets, redact
from migrawave.llm.tables import read, word_count, written


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good. Documents without an id are kept or dropped together."""
    kept = select_quality(docs, read(spark, sf_dir, "labels")).where("selected").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose word 5-grams overlap by 80 % or more: the one with the smallest id.

    Of documents without an id, one for each text stays.
    """
    kept = similar_groups(docs).where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    masked = find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to the weights 3, 1, 2; a document taken twice comes twice."""
    mixed = mix(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, repeats=2)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a length bucket and a batch."""
    return pack(docs, word_count(F.col("text")))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

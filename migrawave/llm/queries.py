"""One job for each operator over the corpus tables: job(spark, folder) returns its whole result."""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrawave.llm.fill_in_middle import fill_in_middle, restored
from migrawave.llm.importance import select_quality
from migrawave.llm.license_scan import find_licenses
from migrawave.llm.mixing import cyclic_weights, mix
from migrawave.llm.nearest_vectors import nearest
from migrawave.llm.ngram_join import similar_groups
from migrawave.llm.packing import pack
from migrawave.llm.secrets import find_secrets, spans_text
from migrawave.llm.subword_lattice import score_texts, vocabulary_pieces
from migrawave.llm.tables import read, word_count
from migrawave.llm.token_alignment import align_tokens
from migrawave.llm.token_prefixes import chars_within, n_tokens, token_prefixes

TOKEN_LIMIT = 2_048


def _tokenizer(name: str, folder: str | None) -> Path:
    """A vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log probability of every document under a subword lattice that learns from six sevenths of them."""
    pieces = vocabulary_pieces(str(_tokenizer("piece_bpe_32k.model", tokenizers)))
    return score_texts(read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2, pieces)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents."""
    return find_licenses(read(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, whether it exceeds the limit, and where it would be cut."""
    tokenizer = _tokenizer("word_bpe_49k.json", tokenizers).read_text(encoding="utf-8")
    counted = token_prefixes(read(spark, folder, "documents"), tokenizer)
    return counted.select(
        "doc_id", "n_bytes", n_tokens().alias("n_tokens"), (n_tokens() > TOKEN_LIMIT).alias("over_limit"), chars_within(TOKEN_LIMIT).alias("chars_within")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents resemble those labelled good."""
    return select_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, at 150 % of the corpus and source weights 3, 1, 2."""
    docs = read(spark, folder, "documents")
    mixed = mix(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket and batch of every document, by its number of words."""
    return pack(read(spark, folder, "documents"), word_count(F.col("text")))


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word 3-grams overlap by 90 % or more."""
    return similar_groups(read(spark, folder, "documents"), shingle_words=3, threshold=Fraction(9, 10))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and spans of the known forms, and all spans."""
    found = find_secrets(read(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary line up in every document."""
    a_json = _tokenizer("byte_bpe_50k.json", tokenizers).read_text(encoding="utf-8")
    aligned = align_tokens(read(spark, folder, "documents"), a_json, _tokenizer("piece_bpe_32k.model", tokenizers).read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_overlaps")


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut between its lines and rearranged with the middle last; digests of the result and of the text restored from it."""
    made = fill_in_middle(read(spark, folder, "documents"))
    chars = lambda i: F.length(F.element_at("parts", i)).cast("long")
    return made.select(
        "doc_id",
        "n",
        "form",
        chars(1).alias("prefix_chars"),
        chars(2).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

"""The document operators applied to the ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattice.llm import (
    contamination,
    fingerprints,
    jaccard,
    language,
    language_model,
    packing,
    pieces,
    quality,
    secrets,
    sharding,
    toxicity,
)
from lattice.llm.columns import in_fold
from lattice.operators.storage import materialize
from lattice.sources.tables import read_table


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt in random order to eight shards of equal row counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard_rows(docs, n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: 0.8 similarity of five-word shingles."""
    return jaccard.link_groups(read_table(spark, data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(materialize(packing.pieces(docs, tokenizer_file("word_bpe_49k.json"))))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_fold(F.col("doc_id"), 3, 1))
    network = language.learn(docs.where("NOT held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret found in the documents, by place, with a digest in place of the secret itself."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    forest = secrets.train(secrets.labelled_findings(spark))
    # A plain explode would add a filter on the findings, which repeats the whole search in it.
    found = secrets.scan(docs, forest).select("doc_id", F.explode_outer("secrets").alias("s")).where("s IS NOT NULL")
    digest = F.sha2(F.col("s.secret"), 256).alias("secret_sha256")
    return found.select("doc_id", "s.start", "s.length", digest, "s.score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold(F.col("doc_id"), 5, 0))
    labels = read_table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), 5, 0))
    return toxicity.score(docs, toxicity.learn(docs, labels))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = language_model.score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return fingerprints.compare_neighbours(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in passages of ``benchmark``, and the items they come from."""
    found = contamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

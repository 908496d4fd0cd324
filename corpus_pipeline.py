"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. ``run`` writes
a stage's result as Parquet under the shared checkpoint folder and hands the
written table to the next, so a lost executor costs one stage at most.

    python -c "import corpus_pipeline as p; ...; p.run(spark, '/data/tables')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattice.llm import jaccard, language, packing, quality, secrets
from lattice.llm.columns import set_apart
from lattice.llm.queries import tokenizer_file
from lattice.llm.sifting import sift
from lattice.operators.storage import materialize
from lattice.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language and label those without a label."""
    docs, own = set_apart(docs, "text", "lang")
    found = language.identify(docs, language.learn(docs)).where(language.accepted())
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(own)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and a repeated row once."""
    docs, own = set_apart(docs, "doc_id", "text", "source")
    # Ids can be missing or shared by different texts, so rows are told apart by id and text. Missing ids come last.
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    docs = docs.withColumn("_row", row)
    groups = materialize(jaccard.link_groups(docs, "_row"))
    # Rows to drop, or to look at because they are repeated.
    first = F.min("component_id") == F.col("_row")
    doubtful = groups.groupBy("_row").agg(first.alias("_first"), F.count("*").alias("_rows"))
    doubtful = materialize(doubtful.where("NOT _first OR _rows > 1").select(F.col("_row").alias("_key"), "_first"))
    maybe, clear = sift(docs, "_row", doubtful.select("_key"))
    judged = maybe.join(doubtful, F.col("_row") == F.col("_key"), "left")
    same = Window.partitionBy("_row").orderBy("source")
    kept = judged.where("coalesce(_first, true)").withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    return clear.select(own).union(kept.select(own))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    docs, own = set_apart(docs, "text", "n_chars")
    found = secrets.scan(docs, secrets.train(secrets.labelled_findings(spark)))
    clean = found.withColumn("text", F.col("redacted")).withColumn("n_chars", F.char_length("text").cast("bigint"))
    return clean.select(own)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of every document and their places in training sequences."""
    return packing.pack(materialize(packing.pieces(docs, tokenizer_file("word_bpe_49k.json"))))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs

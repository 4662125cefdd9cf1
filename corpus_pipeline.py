"""Prepare a document corpus for training a language model, stage by stage.

Each stage takes the documents its predecessor kept and returns documents again; the
last returns token ids.  Every stage's result is written to the session's shared
folder and read back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendlake.llm import bpe, decontamination, ngram_join, pii, toxicity
from lendlake.llm.queries import vocabulary_path
from lendlake.llm.staging import staged
from lendlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a classifier learned from ``labels``."""
    scored = toxicity.toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts: the one with the smallest id."""
    return ngram_join.one_of_each_class(docs, ngram_join.near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    hit = found.filter("n_hit > 0").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(hit["id"]) & (F.xxhash64(docs["text"]) == hit["text_hash"])
    return docs.join(hit, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind."""
    found = pii.personal_data(docs).withColumn("text", F.col("masked_text"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_decode(docs, vocabulary_path("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs

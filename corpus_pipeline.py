"""Prepares a document table for training: filter, deduplicate, redact, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.llm import packing, secrets, similar, toxicity
from dosewise.llm.tables import put_back, set_aside
from dosewise.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the toxicity model rejects; learns from the labels in ``folder``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(set_aside(docs, "text"), model)
    return scored.where("predicted = 0").select(*put_back(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share most of their five-word shingles."""
    return similar.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with live-looking credentials replaced in their texts."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the documents in ``folder``; each starts from its predecessor's stored table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs

"""Corpus jobs: each takes a session and the folder of the source tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewise.llm import (
    archives, fingerprints, lexicon, licenses, neighbours, packing, pieces, ranking, secrets, similar, toxicity,
    vector_codes, wrappers,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.license_labels(_read(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.secret_report(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(_read(spark, folder, "documents"), packing.default_tokenizer("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon.encode_round_trip(_read(spark, folder, "documents"), packing.default_tokenizer("byte_bpe_50k.json"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_report(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_documents(_read(spark, folder, "documents"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.fingerprint_report(_read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    return archives.archive_round_trip(_read(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return wrappers.extract_pages(_read(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return neighbours.every_fiftieth(_read(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vector_codes.compress_vectors(_read(spark, folder, "embeddings"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pieces.piece_round_trip(_read(spark, folder, "documents"), packing.default_tokenizer("piece_bpe_32k.model"))

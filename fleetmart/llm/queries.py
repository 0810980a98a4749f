"""Jobs that run the text operators over whole stored tables.

Each takes the session and the folder that holds the tables as Parquet.  Tokenizer
files are looked up in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import (
    language_id,
    lexical_search,
    license_scan,
    main_text,
    packing,
    simhash,
    source_mix,
    token_counts,
    toxicity,
    vector_search,
)
from fleetmart.plans.inputs import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """Splits documents by id into ``divisor`` parts that stay the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def fitted_language_model(documents: DataFrame) -> language_id.LanguageModel | None:
    vocabulary = language_id.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    return language_id.fit_on_documents(documents, vocabulary)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(3) == 1
    model = fitted_language_model(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(4) == 2
    model = toxicity.fit_on_documents(documents.filter(~held_out), read_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", simhash.hex_digits(F.col("simhash")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share the most telling words with each benchmark item."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))

"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before it kept, as a stored table.  Null texts go with the first stage,
as they have no language.  Repeated rows and copies are reduced to one by the third.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.llm import language_id, packing, queries, simhash, source_mix, toxicity
from fleetmart.llm.components import saved
from fleetmart.plans.inputs import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Drop documents without a language (no letter in their text), or not in one of ``languages``.

    Documents that do not name their language get the predicted one.
    """
    model = queries.fitted_language_model(docs)
    if model is None:  # no document names its language, so there is nothing to learn from
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", language_id.language_of(F.col("text"), model)["lang"])
    wanted = F.col("found").isin(list(languages)) if languages else F.col("found") != language_id.UNDETERMINED
    return found.filter(wanted).withColumn("lang", F.coalesce("lang", "found")).drop("found")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, calls toxic."""
    model = toxicity.fit_on_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of every document in a training sequence."""
    return packing.pack_documents(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing the result of each one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs

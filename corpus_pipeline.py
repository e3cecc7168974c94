"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. Its
result is written as Parquet and read again, so a lost executor never costs more than one
stage. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm import decontamination, jaccard_join, language, packing, private_data
from tripspark.operators.storage import materialize
from tripspark.session import fresh_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without a text or without a letter.

    If no document names its language, none can be predicted, and the letters alone decide.
    """
    profiles = language.learn_profiles(docs.where(F.col("lang") != language.UNKNOWN))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Whole rows travel as one column, so that no column of theirs meets one of the operator's.
    found = language.predict_language(docs.select("text", F.struct("*").alias("document")), profiles)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a near copy of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    masked = private_data.redact(private_data.find_private_data(docs.select("text", F.struct("*").alias("document"))))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*[new.get(name, F.col("document")[name]).alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, packing.default_ranks_file())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the packed pieces."""
    folder = fresh_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}_{name.replace(' ', '_')}")
    return docs

"""Exact duplicates of texts, found without sending a large group of copies to one task.

Copies are combined three times: inside each task that reads documents, then among the tasks
that share a salt, and then among the salts. Each time the whole texts are compared; the digest
only sorts and names them. What comes back to the documents is a digest and a few numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.skew import join_facts
from tripspark.operators.storage import materialize
from tripspark.session import fresh_workspace

SALTS = 64


def text_digest(content: Column) -> Column:
    """SHA-256 of a text in lower-case hexadecimal."""
    return F.sha2(content, 256)


def _judge(documents: DataFrame, carried: Column, digest) -> DataFrame:
    """`carried` of each document with its group: digest, keep_id, group_size and kept."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        carried.alias("carried"), F.col("doc_id").cast("long").alias("id"), F.length(text).alias("chars"),
        F.regexp_replace(text, r"[ \t-\r]+", "").alias("content")).withColumn("digest", digest(F.col("content")))

    # The larger struct is the longer text, then the smaller id; a null id comes after all others.
    best = F.struct("chars", F.bitwise_not("id").alias("id"))
    salted = rows.groupBy("digest", "content", (F.spark_partition_id() % SALTS).alias("salt")).agg(
        F.max(best).alias("best"), F.count("*").alias("group_size"))
    groups = salted.repartition("digest").groupBy("digest", "content").agg(
        F.max("best").alias("best"), F.sum("group_size").alias("group_size"))
    # A digest that stands for one text alone identifies it. Where texts share one, they are kept.
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(groups.select(
        "digest", F.when(shared, F.col("content")).alias("shared"), "group_size", F.col("best.chars").alias("keep_chars"),
        F.bitwise_not("best.id").alias("keep_id")), fresh_workspace(documents.sparkSession, "equal_texts"))

    clashing = groups.where("shared is not null")
    unique = groups.where("shared is null and group_size > 1").drop("shared")
    if clashing.isEmpty():
        found = join_facts(rows.drop("content"), unique, "digest", "group_size", "id")
    else:
        alone = rows.join(clashing.select("digest").distinct(), "digest", "left_anti").select("carried", "id", "chars", "digest")
        found = join_facts(alone, unique, "digest", "group_size", "id").unionByName(
            rows.withColumnRenamed("content", "shared").join(clashing, ["digest", "shared"]).drop("shared"))
    single = F.col("group_size").isNull()
    return found.select(
        "carried", "digest", F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")))).alias("kept"))


def group_equal_texts(documents: DataFrame, digest=text_digest) -> DataFrame:
    """Tell for each document which one stays of all documents with the same text.

    Texts are the same if they are identical without blanks, tabs and line ends; a null text is
    empty. The longest original text stays, then the smallest `doc_id`. Reads `doc_id` and
    `text` and returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and
    `digest`. Rows that repeat both the id and the text of the one that stays are the same
    document and are all marked as kept. A null id comes after all others.
    """
    return _judge(documents, F.col("doc_id"), digest).withColumnRenamed("carried", "doc_id").select(
        "doc_id", "keep_id", "group_size", "kept", "digest")


def keep_one_of_equal_texts(documents: DataFrame) -> DataFrame:
    """The documents that stay, one row for each distinct text, with all their columns."""
    kept = _judge(documents, F.struct("*"), text_digest).where("kept")
    return kept.groupBy("digest").agg(F.first("carried").alias("carried")).select("carried.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by their text without white space and name the one that stays."""
    return group_equal_texts(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")

"""Idempotent landing of raw tables as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .fs import path_exists, publish


def land_table(spark: SparkSession, source: str, destination: str, fmt: str = "parquet",
               schema: StructType | None = None, **options) -> DataFrame:
    """Copy ``source`` to ``destination`` as Parquet once, and return the landed table.

    An existing destination is left untouched and the source is not read; a
    missing source with no destination is an error. Rows are copied as read:
    repeats, NULLs, NaN and text stay exactly as they are. The rows are written
    beside the destination first, so a broken run never leaves part of a table there.
    """
    if path_exists(spark, destination):
        return spark.read.parquet(destination)
    if not path_exists(spark, source):
        raise FileNotFoundError(f"neither {source} nor {destination} exists")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    written = f"{destination.rstrip('/')}.landing-{uuid.uuid4().hex[:12]}"
    reader.load(source).write.parquet(written)
    publish(spark, written, destination)
    return spark.read.parquet(destination)

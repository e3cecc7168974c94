"""Gzip-compressed CSV export with a header, for tools outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Overwrite ``path`` with CSV parts, one header line each; NULL is an empty field, and blanks around text stay."""
    (df.write.mode("overwrite").option("header", True).option("compression", compression)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exported CSV back with an explicit schema (empty fields are NULL)."""
    return (spark.read.schema(schema).option("header", True).option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST").csv(path))

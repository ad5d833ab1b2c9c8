"""Reading text tables and splitting texts into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def read_texts(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def split_words(text: Column, space: str = SPACE) -> Column:
    """The words of a text in order; an empty array for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), space), "")


def span_digest(spans: Column) -> Column:
    """Lower-case hex SHA-256 of a comma-joined span list."""
    return F.sha2(spans, 256)

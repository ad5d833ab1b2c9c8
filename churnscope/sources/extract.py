"""The subscription extract, the charges and three code tables, read as Parquet.

A data folder holds one Parquet dataset per table (``subscriptions.parquet``,
``markets.parquet`` and so on; each may be a file or a folder of files).
Readers return lazy DataFrames, so column pruning and filter push-down reach
the scan.  The extract is checked against its declared schema on read, because
every analysis relies on the column types below.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: One row per subscription and extract run, as the extract delivers it.
SUBSCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("stop_date", T.DateType()),
        T.StructField("stop_type", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("monthly_fee", T.DoubleType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("rate_plan", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

#: One row per billed amount; a line delivered twice repeats its ``line_id``.
CHARGES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("billed_on", T.DateType()),
        T.StructField("service_days", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

FEE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("changed_on", T.DateType()),
        T.StructField("monthly_fee", T.DoubleType()),
    ]
)

EXTRACT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("launch_date", T.DateType()),
    ]
)

CHANNELS_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_group", T.StringType()),
    ]
)

STOP_CODES_SCHEMA = T.StructType(
    [
        T.StructField("stop_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SUBSCRIPTION_COLUMNS = [f.name for f in SUBSCRIPTION_SCHEMA.fields]


def _same_type(actual: T.DataType, expected: T.DataType) -> bool:
    # Timestamps without a time zone may be read as either timestamp type,
    # depending on how the writer flagged them.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(expected, stamps):
        return isinstance(actual, stamps)
    return actual == expected


def check_schema(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Fail unless ``df`` has every column of ``schema`` with its type.

    Extra columns are dropped and the declared column order is restored.
    Nullability is not compared: Parquet readers mark every column nullable.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{name} does not match its schema: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<name>.parquet``, file or folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract rows, checked against :data:`SUBSCRIPTION_SCHEMA`."""
    return check_schema(read_table(spark, data_dir, "subscriptions"), SUBSCRIPTION_SCHEMA, "subscriptions")


def read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(read_table(spark, data_dir, "charges"), CHARGES_SCHEMA, "charges")


def read_fee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(read_table(spark, data_dir, "fee_changes"), FEE_CHANGES_SCHEMA, "fee_changes")


def read_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(read_table(spark, data_dir, "extract_runs"), EXTRACT_RUNS_SCHEMA, "extract_runs")


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(read_table(spark, data_dir, "markets"), MARKETS_SCHEMA, "markets")


def read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(read_table(spark, data_dir, "channels"), CHANNELS_SCHEMA, "channels")


def read_stop_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_schema(read_table(spark, data_dir, "stop_codes"), STOP_CODES_SCHEMA, "stop_codes")

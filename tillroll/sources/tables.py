"""Declared schemas and readers of the input tables.

Inputs are read with their declared schema, never an inferred one, so a file
written with another physical type fails loudly instead of changing results.
Parquet column pruning and filter pushdown apply to every reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight raw order columns, in the log's order.
ORDER_COLUMNS = (
    "row_id",
    "date",
    "customer_segment",
    "order_amount_old",
    "cost",
    "is_return",
    "payment_method",
    "hour_of_day",
)

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS[1:]]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("ingest_time", T.TimestampNTZType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

TIER_RULES_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.StringType(), True),
        T.StructField("typos", T.ArrayType(T.StringType()), True),
        T.StructField("margin_floor", T.DoubleType(), True),
        T.StructField("miss_at_floor", T.BooleanType(), True),
        T.StructField("high_value", T.BooleanType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` stored as `<name>.parquet` under `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The raw transaction log: row_id as bigint, the other seven columns as text."""
    return _read(spark, path, RAW_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed lines as a batch table."""
    return _read(spark, path, FEED_SCHEMA)


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
    schema: T.StructType = FEED_SCHEMA,
) -> DataFrame:
    """Landed feed files as a stream, oldest file first; `schema` for files of another table."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed_batches(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of landed feed files."""
    return _read(spark, path, FEED_BATCHES_SCHEMA)


def read_tier_rules(spark: SparkSession, path: str) -> DataFrame:
    """The tier rule set: typos, margin floors and high-value flags per tier."""
    return _read(spark, path, TIER_RULES_SCHEMA)

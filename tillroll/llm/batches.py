"""Run per-text Python work over Arrow batches, and read the tables the jobs start from."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Hashable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillroll
from tillroll.session import materialise

# Send the library's functions to the executors whole, so that it need not be installed there.
cloudpickle.register_pickle_by_value(tillroll)


def keep_in_worker(name: Hashable, make: Callable[[], Any]) -> Any:
    """One object per name for the life of a Python worker, made on first use.

    The library's own globals end with each task, since it travels by value.
    """
    kept = vars(sys.modules.setdefault("_tillroll_worker", ModuleType("_tillroll_worker"))).setdefault("kept", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keyed_text(docs: DataFrame) -> DataFrame:
    """doc_id and text alone (a NULL text reads as empty), whatever else the table holds."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def text_id(docs: DataFrame) -> Column:
    """A hash of doc_id and text, which tells rows apart where doc_ids are missing or repeated."""
    return F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit("")))


def marked_to_stay(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of docs that are marked as kept, with all their columns.

    marked: doc_id, text_id and kept of every row. Rows are told apart by
    doc_id and text together; of rows that repeat both, one stays.
    """
    rows = marked.groupBy("doc_id", "text_id").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    rows = materialise(rows.where("not kept or n > 1"), "dropped-documents")
    same = lambda other: docs["doc_id"].eqNullSafe(other["doc_id"]) & (text_id(docs) == other["text_id"])
    stay, repeated = docs.join(rows, same(rows), "left_anti"), rows.where("kept")
    if repeated.isEmpty():
        return stay
    repeated = docs.join(repeated, same(repeated), "left_semi").withColumn("_text_id", text_id(docs))
    return stay.union(repeated.dropDuplicates(["doc_id", "_text_id"]).drop("_text_id"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that few texts are Python strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_columns(
    df: DataFrame, schema: str, start: Callable[[], Callable[..., dict[str, list]]]
) -> DataFrame:
    """Apply a function from columns to columns to every Arrow batch.

    `start` runs once per task and returns the function, so that models and
    tokenizers load once. The function gets each column of the batch as an
    Arrow array and returns the new columns by name, of any common length.
    """
    columns = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(work(*batch.columns), schema=columns)

    return df.mapInArrow(run, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))

"""Bounded training samples, with a fifth of all documents held out."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int
) -> tuple[DataFrame, dict[object, float]]:
    """doc_id, text and label of at most `rows` documents for each label value, drawn by a hash of their doc_id.

    A rare value is thus drawn as fully as a common one. The second result
    gives, by value, the log of labelled rows per drawn row; added to a model's
    log odds, it restores the shares that the values have in the whole table.

    Only ids are drawn over the whole table; then the texts of the few drawn
    ones are fetched. Rows with a NULL label or text take no part.
    """
    known = labels.where(~held_out() & F.col(label).isNotNull()).select("doc_id", label)
    shares = known.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    counts = {row[label]: row["n"] for row in shares.collect()}
    # Hashes are spread evenly, so the lowest ones of a common value are found without sorting all its rows.
    low = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < 4.0 * rows / F.col("n")
    place = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id"))
    likely = known.join(F.broadcast(shares), label).where(low).select("doc_id", label)
    drawn = likely.withColumn("place", place).where(F.col("place") <= rows).drop("place")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return texts, {value: math.log(max(1.0, n / rows)) for value, n in counts.items()}


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int
) -> tuple[list[tuple[str, object]], dict[object, float]]:
    """(text, label) of training_sample on the driver, and its second result."""
    texts, weights = training_sample(docs, labels, label, rows)
    found = texts.orderBy("doc_id", label, "text").select("text", label).collect()
    return [(row["text"], row[label]) for row in found], weights

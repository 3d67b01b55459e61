"""Exact deduplication by grace hashing.

Records are dealt to tasks by a hash of their content. A task deals them on to
spill files by further bits of the hash, again and again, until the distinct
texts of a file fit an open-addressing table in memory. The table compares
complete contents, so two texts are one group only if they are identical.

The same table runs first over each input partition. Of a text with millions
of copies, one record per partition is left to be shuffled.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import arrow_schema, keyed_text, marked_to_stay, text_id
from tillroll.session import materialise

# (hash of the content, content, largest doc_id if any has one, number of documents)
Record = tuple[int, str, int | None, int]
GROUP_SCHEMA = "content_hash bigint, text string, keep_id bigint, group_size bigint"
TABLE_CHARS = 64_000_000
FAN_OUT_BITS = 4


class ContentTable:
    """Open addressing with linear probing; equal contents share one slot."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.records: list[Record] = []
        self.chars = 0

    def _slot(self, key: int, text: str) -> int:
        mask = len(self.slots) - 1
        at = key & mask
        while (k := self.slots[at]) >= 0:
            if self.records[k][0] == key and self.records[k][1] == text:
                break
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> None:
        key, text, keep_id, n = record
        at = self._slot(key, text)
        if (k := self.slots[at]) >= 0:
            _, _, other_id, others = self.records[k]
            if keep_id is None or (other_id is not None and other_id > keep_id):
                keep_id = other_id
            self.records[k] = (key, text, keep_id, n + others)
            return
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.chars += len(text) + 100
        if 2 * len(self.records) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for k, (key, text, _, _) in enumerate(self.records):
                self.slots[self._slot(key, text)] = k


def grace_groups(
    records: Iterable[Record], table_chars: int = TABLE_CHARS, used_bits: int = 20
) -> Iterator[Record]:
    """One record per distinct content, with at most about table_chars in memory.

    Spill files belong to the task alone: they have no name, so the system
    frees them when the task ends, however it ends. Contents whose whole hash
    is equal cannot be dealt apart; their table grows as it must.
    """
    table, files = ContentTable(), None
    for record in records:
        if files is None:
            table.add(record)
            if table.chars <= table_chars or used_bits >= 60:
                continue
            files = [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
            held, table = table.records, ContentTable()
        else:
            held = [record]
        for r in held:
            pickle.dump(r, files[(r[0] >> used_bits) & ((1 << FAN_OUT_BITS) - 1)])
    yield from table.records
    for file in files or ():
        with file:
            file.seek(0)
            yield from grace_groups(_read(file), table_chars, used_bits + FAN_OUT_BITS)


def _read(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batch(records: list[Record], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), schema)], schema=schema)


def _merge(schema: pa.Schema, table_chars: int, batches: Iterator[pa.RecordBatch]):
    records = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    out, chars = [], 0
    for record in grace_groups(records, table_chars):
        out.append(record)
        chars += len(record[1])
        if chars > 8_000_000 or len(out) == 10_000:
            yield _batch(out, schema)
            out, chars = [], 0
    if out:
        yield _batch(out, schema)


def content_groups(docs: DataFrame, table_chars: int = TABLE_CHARS) -> DataFrame:
    """text, keep_id and group_size of every distinct text."""
    merge = partial(_merge, arrow_schema(GROUP_SCHEMA), table_chars)
    records = keyed_text(docs).select(
        F.xxhash64("text").alias("content_hash"), "text", F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    local = records.mapInArrow(merge, GROUP_SCHEMA)
    return local.repartition("content_hash").mapInArrow(merge, GROUP_SCHEMA)


def marked_rows(docs: DataFrame) -> DataFrame:
    """The rows of mark_exact_copies, with their text_id."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    groups = content_groups(docs).where("group_size > 1").select(digest, "keep_id", "group_size")
    groups = materialise(groups, "copy-groups")
    keyed = keyed_text(docs)
    return (
        keyed.select("doc_id", text_id(keyed).alias("text_id"), digest)
        .join(groups, "digest", "left")
        .select(
            "doc_id",
            "text_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the group's keep_id and size, and whether this row stays.

    Texts are compared as they are; NULL counts as empty. Of equal texts the
    row with the largest doc_id stays (of repeated rows with one doc_id, each
    is marked as kept). A row without a doc_id stays only if no equal text has one.
    """
    return marked_rows(docs).drop("text_id")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each text, with all their columns."""
    return marked_to_stay(docs, marked_rows(docs))

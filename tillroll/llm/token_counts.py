"""Token counts through a cache of content digests.

The cache is a table of (tokenizer_sha256, content_sha256, n_tokens) files.
A text whose digest is stored under this tokenizer's digest costs a join;
each distinct new text is encoded once and appended for later runs.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import keyed_text, map_columns
from tillroll.llm.wordwise import WordwiseEncoder, in_parts

CACHE_SCHEMA = "tokenizer_sha256 string, content_sha256 binary, n_tokens bigint"


def file_digest(path: str) -> str:
    """The tokenizer's version: a digest of its whole file."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _start(tokenizer_file: str, version: str):
    if tokenizer_file.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        count = lambda texts: map(len, pieces.encode(texts, num_threads=1))
    else:
        encoder = WordwiseEncoder(tokenizer_file)
        count = lambda texts: (len(ids) // 4 for ids in encoder.encode(texts))

    def work(digest, text):
        n = [k for part in in_parts(text.to_pylist()) for k in count(part)]
        return {"tokenizer_sha256": [version] * len(n), "content_sha256": digest, "n_tokens": n}

    return work


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_path: str, token_limit: int = 1024
) -> DataFrame:
    """n_bytes, n_tokens and over_limit (n_tokens > token_limit) of every document.

    cache_path is a folder that runs may share; it is created by the first
    one. Counting must not change with the content's key, so the normalised
    content is the text itself, NULL read as empty: 0 bytes and 0 tokens.
    Two runs that fill the cache at once may store a digest twice, with the
    same count; the second is ignored. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    version = file_digest(tokenizer_file)
    keyed = keyed_text(docs).withColumn("content_sha256", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return cache.where(F.col("tokenizer_sha256") == version)

    texts = keyed.groupBy("content_sha256").agg(F.first("text").alias("text"))
    new = texts.join(stored(), "content_sha256", "left_anti")
    counted = map_columns(new, CACHE_SCHEMA, partial(_start, tokenizer_file, version))
    counted.write.mode("append").parquet(cache_path)

    counts = stored().groupBy("content_sha256").agg(F.first("n_tokens").alias("n_tokens"))
    return (
        keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content_sha256")
        .join(counts, "content_sha256")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))
    )

"""The corpus jobs with their production parameters, each over its whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    bpe_trie,
    exact_dedup,
    language_crf,
    lexicon_trie,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    source_mix,
    token_alignment,
    token_counts,
    vector_search,
)
from tillroll.llm.batches import read_table, tokenizer_path
from tillroll.session import work_path


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return bpe_trie.round_trip_digests(docs, tokenizer_path("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token counts of every document, through a cache of this run's own."""
    docs = read_table(spark, data_dir, "documents")
    cache = work_path(spark, "token-counts", uuid.uuid4().hex)
    return token_counts.count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), cache)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts, and the document of each that stays."""
    return exact_dedup.mark_exact_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, judged by how many sources share them."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least 75 % alike."""
    return near_duplicates.mark_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language_crf.identify_languages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return lexicon_trie.score_toxicity(docs, labels)


def token_alignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align on every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_documents(
        docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    mixed = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part")

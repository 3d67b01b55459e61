"""Encoding against the tokenizers library, and packing against its own limits."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm.batches import tokenizer_path
from tillroll.llm.bpe_trie import TrieBpe, round_trip_digests
from tillroll.llm.packing import best_fit, pack_documents
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.wordwise import KNOWN, WordwiseEncoder, library_encoder, load_tokenizer

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_ids_equal_the_library(name):
    rng = random.Random(1)
    letters = [chr(c) for c in KNOWN] + list("  \n\t'stredvml012aeiou") * 20 + list("中é́ 😀")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "", "   ", "don't  DON'T\n\n x"]
    path = tokenizer_path(name)
    trie = TrieBpe(path) if name == BYTES else None
    ids = WordwiseEncoder(path, trie and trie.encode_stretches).encode(texts)
    assert ids == library_encoder(load_tokenizer(path))(texts)
    if trie:
        assert [trie.decode(i) for i in ids] == texts


def test_round_trip_and_cached_counts(spark, odd_docs, no_docs, tmp_path):
    path, cache = tokenizer_path(BYTES), str(tmp_path / "cache")
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    trips = round_trip_digests(odd_docs, path).collect()
    assert len(trips) == odd_docs.count()
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in trips)
    tokens = {r.doc_id: r.n_tokens for r in trips}
    for _ in range(2):
        counted = count_tokens(odd_docs, path, cache).collect()
        assert len(counted) == odd_docs.count()
        assert all(r.n_tokens == tokens[r.doc_id] for r in counted)
        assert all(r.n_bytes == len(texts[r.doc_id].encode()) for r in counted)
        assert spark.read.parquet(cache).count() == len(set(texts.values()))  # nothing is stored twice
    assert count_tokens(no_docs, path, cache).count() == 0


def test_best_fit_keeps_every_limit():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 500)
    capacity = np.array([100.0, 3.0, 6000.0])
    bins = best_fit(np.minimum(lengths, 77), capacity, np.ones(3))
    for b in np.unique(bins):
        own = np.minimum(lengths, 77)[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6000


def test_packed_sequences_have_no_gaps(odd_docs, no_docs):
    placed = pack_documents(odd_docs, tokenizer_path(WORDS), 64).toPandas()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    placed = placed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert set(placed.doc_id) == {r.doc_id for r in odd_docs.collect()}
    assert placed.sequence_id.nunique() <= placed.length.sum() // 64 + 1
    assert pack_documents(no_docs, tokenizer_path(WORDS)).count() == 0

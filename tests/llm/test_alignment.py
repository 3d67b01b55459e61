"""Token alignment against plain loops over both libraries' own tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm.batches import tokenizer_path
from tillroll.llm.bpe_trie import byte_letters
from tillroll.llm.token_alignment import align_documents, aligned_groups, shared_cuts
from tillroll.llm.wordwise import load_tokenizer

A_FILE, B_FILE = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def token_spans():
    """(A tokens, B tokens) of a text as (id, from, to), straight from the libraries."""
    import sentencepiece

    letters = byte_letters()
    bytewise = load_tokenizer(A_FILE)
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=B_FILE)

    def piece_bytes(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    def spans(ids, texts):
        at, out = 0, []
        for i, text in zip(ids, texts):
            out.append((i, at, at + len(text)))
            at += len(text)
        return out if ids else []

    def of(text: str):
        if not text:
            return [], []
        a = bytewise.encode(" " + text, add_special_tokens=False)
        b = pieces.encode(text)
        a_text = [bytes(letters[c] for c in token) for token in a.tokens]
        b_text = [piece_bytes(i) for i in b]
        if not b"".join(a_text) == b"".join(b_text) == (" " + text).encode():
            return [], []
        return spans(a.ids, a_text), spans(b, b_text)

    return of


def grouped(a, b) -> str:
    """Groups written out from the set of shared ends."""
    shared, out = sorted({t[2] for t in a} & {t[2] for t in b}), []
    for start, end in zip([0, *shared], shared):
        sides = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)]
        out.append("|".join(sides))
    return ";".join(out)


def expected(texts: dict[int, str], token_spans) -> dict[int, tuple]:
    tokens = {k: token_spans(text or "") for k, text in texts.items()}
    links = {
        k: [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] for k, (a, b) in tokens.items()
    }
    n = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (i, _), times in n.items():
        best[i] = max(best[i], times)
    out = {}
    for k, (a, b) in tokens.items():
        groups = grouped(a, b)
        out[k] = (
            len(a), len(b), len(groups.split(";")) if groups else 0, len(links[k]),
            sum(n[p] == best[p[0]] for p in links[k]), sum(n[p] for p in links[k]),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    letters = list("  \n\t\r.,'aeinrst0123ABé") * 8 + list("中文😀ß  \x1c\x00€́<>|x")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 50))) for _ in range(400)]
    return texts + [
        None, "", " ", "   ", "\n", " a", "a ", "a  ", "x" * 3000, "own ▁ space mark", "a<|endoftext|>b </s> <0x41>",
        "the cat. the cat. the dog", "the cat. the cat. the dog",
    ]


def test_alignment_equals_plain_loops(spark, token_spans):
    texts = dict(enumerate(made_up_texts()))
    rows = [(k, text, 1, "x") for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, words string").repartition(3)
    found = align_documents(docs, A_FILE, B_FILE).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(texts, token_spans)
    groups = {r.doc_id: r.token_groups for r in aligned_groups(docs, A_FILE, B_FILE).collect()}
    assert groups == {k: grouped(*token_spans(text or "")) for k, text in texts.items()}


def test_odd_documents_and_none(odd_docs, no_docs):
    found = align_documents(odd_docs, A_FILE, B_FILE)
    assert found.count() == odd_docs.count()
    none = "n_a + n_b + n_groups + n_links + count_sum = 0 and groups_sha256 = ''"
    assert found.where(none).where("doc_id < 2").count() == 2
    assert align_documents(no_docs, A_FILE, B_FILE).count() == 0


def test_shared_cuts_are_all_common_ends():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 400):
        a, b = (np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size + 1)) for _ in range(2))
        a_cuts, b_cuts = shared_cuts(a, b)
        assert a[a_cuts].tolist() == b[b_cuts].tolist() == sorted(set(a) & set(b))

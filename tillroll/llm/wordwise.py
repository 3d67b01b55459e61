"""Exact tokenization, one distinct stretch of text at a time.

Both tokenizer files split a text into words before they apply their merges,
and a word's ids do not depend on its neighbours. No word reaches over a
single space, so each worker cuts texts there and keeps the ids of the
stretches it has seen, as little-endian unsigned 32-bit bytes: a text costs
one split and one lookup per stretch. Texts with characters outside the
ranges below, or with a special token's string, go to the tokenizers library
whole. Results equal the library's in all cases.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np

# Printable ASCII, line breaks and tabs, Latin letters with their marks, common dashes and
# quotes, the euro sign. None of these characters combines with a neighbour, so Unicode
# normalisation leaves them as they are.
RANGES = "\t-\r -~\x85\xa0-\u012f\u0131-\u017f\u2010-\u2027\u20ac"
UNKNOWN = re.compile(f"[^{RANGES}]")
KNOWN = [c for c in range(0x20AD) if not UNKNOWN.match(chr(c))]
SPACE = "\t-\r \x85\xa0"
SPACE_AFTER_SPACE = re.compile(f" [{SPACE}]")
SPACE_BEFORE_SPACE = [c + " " for c in "\t\n\v\f\r\x85\xa0"]
# Stretches held per worker; a full store is emptied, which costs time but never a result.
STORE_SIZE = 900_000


def _char_class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in KNOWN if unicodedata.category(chr(c))[0] == kind)


LETTER, NUMBER = _char_class("L"), _char_class("N")
# The split pattern of the byte-level tokenizer file, with the Unicode classes written out.
# Runs of letters, by far the commonest, are tried first; no contraction starts with a letter.
BYTE_WORDS = re.compile(
    f" ?[{LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_encoder(tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Encode texts with the library; ids as little-endian unsigned 32-bit bytes."""

    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    return encode


class WordwiseEncoder:
    """Ids of whole texts from a store of stretches, filled through `encode_new`."""

    def __init__(self, path: str, encode_new: Callable[[list[str]], list[bytes]] | None = None):
        tokenizer = load_tokenizer(path)
        self.encode_texts = library_encoder(tokenizer)
        self.encode_new = encode_new or self.encode_texts
        self.drops_space = tokenizer.normalizer is not None  # the file that lower-cases
        self.store: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str] | None:
        """The text's stretches; None if only the library can tell where words end."""
        if UNKNOWN.search(text) or "<|" in text:
            return None
        if self.drops_space:
            return text.lower().split()
        if SPACE_AFTER_SPACE.search(text) or any(run in text for run in SPACE_BEFORE_SPACE):
            return BYTE_WORDS.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.cut(text) for text in texts]
        whole = iter(self.encode_texts([t for t, parts in zip(texts, cut) if parts is None]))
        if len(self.store) > STORE_SIZE:
            self.store.clear()
        find = self.store.get
        found = [parts if parts is None else list(map(find, parts)) for parts in cut]
        partial = [k for k, ids in enumerate(found) if ids and None in ids]
        new = list({p for k in partial for p, ids in zip(cut[k], found[k]) if ids is None})
        self.store.update(zip(new, self.encode_new(new)))
        for k in partial:
            found[k] = map(find, cut[k])
        return [next(whole) if ids is None else b"".join(ids) for ids in found]


def in_parts(texts: Iterable[str], chars: int = 4_000_000):
    """Cut a batch into runs of about `chars` characters, to bound what is split at once."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part

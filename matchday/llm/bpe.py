"""Byte-pair encoding and decoding of whole texts with a segment tree over pair ranks.

The leaves of the tree hold the merge ranks of adjacent symbols; every inner node holds
the smaller of its children, the left one on ties. The root is thus the leftmost pair of
the lowest rank. A merge changes three leaves, each in logarithmic time.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.text_arrays import pieces

# Encoded words that a worker keeps, twice over: when the new ones are so many, they become
# the old ones, so frequent words stay. Some 150 MB at most.
CACHED_WORDS = 300_000
_NONE = 1 << 60
_SEPARATORS = re.compile("[\x1c-\x1f]")
# How the vocabulary's pre-tokenizer cuts a lower-case word of printable ASCII characters.
_ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_loaded: dict[str, "PairEncoder"] = {}


class PairEncoder:
    """Encodes with a vocabulary file of pieces, merges and an end-of-word suffix."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank << 40) for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_file(path)
        self.text_of = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """Ids of one pre-token."""
        ids = [self.vocab[c] for c in part[:-1]]
        ids.append(self.vocab[part[-1] + self.suffix])
        n = len(ids)
        if n == 1:
            return ids
        get, merged = self.merges.get, self.merged
        size = 1 << (n - 1).bit_length()
        # A leaf is its pair's rank above its position, so that min() is leftmost-lowest.
        level = [_NONE if (rank := get(pair)) is None else rank | i for i, pair in enumerate(zip(ids, ids[1:]))]
        level += [_NONE] * (size - n + 1)
        levels = [level]
        while len(level) > 1:
            level = [a if a < b else b for a, b in zip(level[::2], level[1::2])]
            levels.append(level)
        # One list for the whole tree: the root at 1, the children of i at 2i and 2i + 1.
        tree = [_NONE]
        for level in reversed(levels):
            tree += level
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < _NONE:
            i = tree[1] & 0xFFFFFFFFFF
            j = after[i]
            ids[i] = merged[tree[1] >> 40]
            ids[j] = -1
            k = after[i] = after[j]
            h = before[i]
            if k < n:
                before[k] = i
            for leaf, pair in ((j, None), (i, (ids[i], ids[k]) if k < n else None), (h, (ids[h], ids[i]))):
                if leaf < 0:
                    continue
                rank = get(pair)
                value = _NONE if rank is None else rank | leaf
                at = size + leaf
                while at and tree[at] != value:
                    tree[at] = value
                    at >>= 1
                    if at:
                        a, b = tree[2 * at], tree[2 * at + 1]
                        value = a if a < b else b
        return [i for i in ids if i >= 0]

    def part(self, part: str) -> bytes:
        """Ids of one pre-token as 32-bit little-endian bytes."""
        # An ASCII pre-token is its own word; others are in the vocabulary's byte alphabet.
        key = part if part.isascii() else "\0" + part
        got = self.new.get(key) or self.old.get(key)
        if got is None:
            ids = self.merge(part)
            got = struct.pack(f"<{len(ids)}I", *ids)
        self.new[key] = got
        return got

    def word(self, word: str) -> bytes:
        """Ids of a run of characters without white space."""
        if word.isascii() and word.isalpha():
            return self.part(word.lower())
        if word.isascii() and word.isprintable():
            return b"".join([self.part(p) for p in _ASCII_PARTS.findall(word.lower())])
        library = self.library
        parts = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(word))
        return b"".join([self.part(p) for p, _ in parts])

    def encode(self, text: str | None) -> bytes:
        """A whole text's ids as 32-bit little-endian bytes."""
        if not text:
            return b""
        made = []
        spans = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        for span in spans:
            if span in self.special:
                made.append(struct.pack("<I", self.special[span]))
                continue
            if len(self.new) > CACHED_WORDS:
                self.old, self.new = self.new, {}
            new, old = self.new, self.old
            for w in re.split("[ \t\n\r]+", span) if _SEPARATORS.search(span) else span.split():
                got = new.get(w)
                if got is None:
                    got = new[w] = old[w] if w in old else self.word(w)
                made.append(got)
        return b"".join(made)

    def decode(self, ids: bytes) -> str:
        text_of = self.text_of
        return " ".join([text_of[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encoder(path: str) -> PairEncoder:
    """One encoder for each worker process and vocabulary file."""
    if path not in _loaded:
        _loaded[path] = PairEncoder(path)
    return _loaded[path]


def encode_documents(docs: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode each document's whole text.

    Gives doc_id, n_tokens, the hashes of ids and of the decoded text and, if wanted, the
    ``ids`` and ``decoded`` themselves. A null or empty text has no tokens. Every input row
    gives one row; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(path)
        for batch in pieces(batches):
            ids = [e.encode(t) for t in batch.column("text").to_pylist()]
            made = [(i, e.decode(i)) for i in ids]
            columns = [batch.column("doc_id"), pa.array([len(i) // 4 for i, _ in made], pa.int64()),
                       pa.array([hashlib.sha256(i).hexdigest() for i, _ in made], pa.string()),
                       pa.array([hashlib.sha256(d.encode()).hexdigest() for _, d in made], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns += [pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i, _ in made], pa.list_(pa.int32())),
                            pa.array([d for _, d in made], pa.string())]
                names += ["ids", "decoded"]
            yield pa.record_batch(columns, names)

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
              "ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", "text").mapInArrow(
        encode, schema + (", ids array<int>, decoded string" if with_ids else ""))

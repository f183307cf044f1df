"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by the tokenizer's pattern. The words that a batch
of texts brings for the first time are merged together: each is a row of
token ids with the rank of every neighbouring pair beside it. A scan finds the
lowest rank of each row, the boundary there is deleted, the rest of the row
moves up, and only the two ranks next to the new token are looked up again.
Words too long for such rows are merged with a heap. Merged words are kept, so
a frequent word costs one lookup.

The vocabulary is read where the query is planned and sent to the tasks, which
need no file of their own. Null texts are empty and have no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm.text import documents_of

#: How byte-level tokenizers split a text into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of the first 256 code points, spelled out for the faster re module.
LATIN_LETTERS, LATIN_NUMBERS, LATIN_SPACES = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN_LETTERS}]+| ?[{LATIN_NUMBERS}]+| ?[^{LATIN_SPACES}{LATIN_LETTERS}{LATIN_NUMBERS}]+"
    rf"|[{LATIN_SPACES}]+(?![^{LATIN_SPACES}])|[{LATIN_SPACES}]+"
)
#: Longest word in bytes that is merged in rows; longer ones use a heap.
SHORT = 32
#: Merged words that a task keeps before it starts afresh.
KEPT_WORDS = 400_000
#: Sets special tokens apart from equal ordinary words; it cannot stand in UTF-8 text.
SPECIAL = "\ud800"
NO_PAIR = np.int32(2**31 - 1)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Bpe:
    """A byte-level tokenizer: the bytes of each id, the pairs that merge, and the texts that are one token."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray  # left id * len(pieces) + right id, ascending
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    kept: dict[str, bytes] = field(default_factory=dict)

    @staticmethod
    def parse(definition: str) -> Bpe:
        """From the text of a tokenizer.json file."""
        told = json.loads(definition)
        vocab, letters = told["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in told.get("added_tokens", [])}
        pieces = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            pieces[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in special.items():
            pieces[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        keys = np.array([vocab[a] * len(pieces) + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        return Bpe(
            pieces, np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32),
            keys[order], order.astype(np.int32), np.array([vocab[a + b] for a, b in merges], np.int32)[order], special,
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in pairs, or -1; a negative id has no pairs."""
        key = left.astype(np.int64) * len(self.pieces) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), at, -1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self.find(left, right)
        return np.where(at >= 0, self.ranks[at], NO_PAIR)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of at most SHORT bytes as little-endian 32-bit numbers."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), int(size.max()) + 1), -1, np.int32)
        ids[np.arange(ids.shape[1]) < size[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        live = np.arange(len(words))
        column = np.arange(ids.shape[1])
        while len(live):
            part, rank = ids[live], ranks[live]
            at = rank.argmin(axis=1)
            row = np.arange(len(live))
            merging = rank[row, at] != NO_PAIR
            live, part, rank, at = live[merging], part[merging], rank[merging], at[merging]
            row = row[: len(live)]
            part[row, at] = self.merged[self.find(part[row, at], part[row, at + 1])]
            after = column > at[:, None]
            part = np.where(after, np.pad(part[:, 1:], ((0, 0), (0, 1)), constant_values=-1), part)
            rank = np.where(after[:, :-1], np.pad(rank[:, 1:], ((0, 0), (0, 1)), constant_values=NO_PAIR), rank)
            last = at == rank.shape[1] - 1
            rank[row, at] = np.where(last, NO_PAIR, self.rank(part[row, at], part[row, np.minimum(at + 1, rank.shape[1])]))
            inner = at > 0
            rank[row[inner], at[inner] - 1] = self.rank(part[row[inner], at[inner] - 1], part[row[inner], at[inner]])
            ids[live], ranks[live] = part, rank
        size = (ids >= 0).sum(axis=1)
        flat, ends = ids[ids >= 0].astype("<u4").tobytes(), np.cumsum(size) * 4
        return [flat[e - 4 * n : e] for n, e in zip(size.tolist(), ends.tolist(), strict=True)]

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word of any length; each merge costs the logarithm of that length."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self.rank(ids[:-1], ids[1:])
        ids, n = ids.tolist(), len(word)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks.tolist()) if r != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = self.pair(left, right)[1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := self.pair(ids[a], ids[b])):
                    heapq.heappush(heap, (found[0], a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def pair(self, left: int, right: int) -> tuple[int, int] | None:
        """(rank, merged id) of a pair that merges."""
        at = int(np.searchsorted(self.pairs, key := left * len(self.pieces) + right))
        return (int(self.ranks[at]), int(self.merged[at])) if at < len(self.pairs) and self.pairs[at] == key else None

    def learn(self, words: set[str]) -> None:
        """Merge and keep these words."""
        for w in [w for w in words if w[0] == SPECIAL]:
            self.kept[w] = struct.pack("<I", self.special[w[1:]])
        new = [(w, w.encode()) for w in words if w[0] != SPECIAL]
        short = [x for x in new if len(x[1]) <= SHORT]
        if short:
            short.sort(key=lambda x: len(x[1]))
            for k in range(0, len(short), 4096):
                part = short[k : k + 4096]
                self.kept.update(zip((w for w, _ in part), self.merge_short([b for _, b in part]), strict=True))
        self.kept.update((w, self.merge_long(b)) for w, b in new if len(b) > SHORT)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        found, new = [], set()
        for text in texts:
            words = self.split(text)
            ids = list(map(self.kept.get, words))
            if None in ids:
                new.update(w for w, i in zip(words, ids, strict=True) if i is None)
                ids = None
            found.append((words, ids))
        self.learn(new)
        return [b"".join(ids or map(self.kept.__getitem__, words)) for words, ids in found]

    def split(self, text: str) -> list[str]:
        """The words of a text; a special token counts as one."""
        if not any(s in text for s in self.special):
            return split_words(text)
        words, at = [], 0
        for m in regex.finditer("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))), text):
            words += [*split_words(text[at : m.start()]), SPECIAL + m[0]]
            at = m.end()
        return words + split_words(text[at:])

    def decode(self, ids: bytes) -> str:
        """The text of these ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_any, _latin = regex.compile(PATTERN), re.compile(LATIN_PATTERN)


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _any.findall(text)
    return _latin.findall(text)


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Bpe:
    """Parsed once for each Python process, so that the words it keeps serve all its tasks."""
    return Bpe.parse(definition)


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def coded(text: str, definition: str):
    """Column expression: (ids as little-endian 32-bit numbers, the text they decode to)."""

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        bpe, ids, back = tokenizer(definition), [], []
        for k in range(0, len(texts), 100):
            found = bpe.encode([t or "" for t in texts.slice(k, 100).to_pylist()])
            ids += found
            back += map(bpe.decode, found)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.string())], ["ids", "decoded"])

    return encode_and_decode(text)


def digest(text: str, definition: str):
    """Column expression: number of tokens, and SHA-256 of the ids and of the decoded text."""

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def encode_and_digest(texts: pa.Array) -> pa.Array:
        bpe, rows = tokenizer(definition), []
        for k in range(0, len(texts), 100):
            for ids in bpe.encode([t or "" for t in texts.slice(k, 100).to_pylist()]):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        return pa.array([dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), r, strict=True)) for r in rows], pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return encode_and_digest(text)


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of each document."""
    return docs.select("doc_id", digest("text", definition).alias("coded")).select("doc_id", "coded.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; equal digests of text and decoded text prove that nothing was lost."""
    return token_digests(documents_of(spark, folder), read_definition())

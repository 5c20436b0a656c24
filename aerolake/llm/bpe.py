"""Byte-level BPE by speculation and verification.

For each distinct word the greedy longest match proposes tokens.  The proposal
is right exactly if no merge would ever cross the border of two neighbouring
tokens, which is tested for all pairs of a batch at once.  Only words that fail
are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import ship_package

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FAR = 2**31
#: Text of the words remembered by a worker, in characters.
MAX_CACHED = 4_000_000
#: Documents are encoded together until they hold this many characters.
STRETCH = 500_000
#: Documents whose ids are sent back together.
ROWS = 200
#: Longer words are merged over a heap.
SHORT = 64


def _byte_letters() -> dict[str, int]:
    """Printable stand-in of every byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    odd = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(odd)}


class Codec:
    """Encoder and decoder for one tokenizer file, given as JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        raw = lambda t: bytes(letters[c] for c in t)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        size = max([*vocab.values(), *self.special.values()]) + 1
        # A token's birth is the rank of the merge that makes it; -1 for single bytes.
        self.birth = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merge = {}
        made = {t for t in vocab if len(t) == 1}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = map(raw, pair if isinstance(pair, list) else pair.split(" "))
            new = vocab[a + b]
            self.merge[vocab[a], vocab[b]] = rank, new
            if a + b not in made:
                made.add(a + b)
                self.birth[new], self.left[new], self.right[new] = rank, vocab[a], vocab[b]
        keys = np.array([a << 32 | b for a, b in self.merge], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], np.array([r for r, _ in self.merge.values()], np.int64)[order]
        self.vocab = {t: i for t, i in vocab.items() if t in made}
        # Length of the longest token that starts with two given bytes.
        self.reach: dict[bytes, int] = {}
        for t in self.vocab:
            self.reach[t[:2]] = max(len(t), self.reach.get(t[:2], 1))
        self.bytes = {i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.words = regex.compile(PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.joined = {pair: rank << 32 | new for pair, (rank, new) in self.merge.items()}
        self.single = [self.vocab[bytes([b])] for b in range(256)]
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers
        self.held = 0

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a[i]`` and ``b[i]`` stay apart when their joint text is merged.

        Undoes the merges of both sides from the last to the first and looks,
        for the pieces that meet at the border at each moment, whether their
        own merge would have come before the next merge of either.
        """
        fine = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        end_a, end_b = np.full(len(a), FAR), np.full(len(a), FAR)
        while len(live):
            key = a << 32 | b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == key, self.ranks[at], FAR)
            # Of equal merges the leftmost comes first.
            crossed = (rank < end_a) & (rank <= end_b) & (rank < FAR)
            fine[live[crossed]] = False
            born_a, born_b = self.birth[a], self.birth[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            undo_a = born_a > born_b
            end_a, end_b = np.where(undo_a, born_a, end_a)[go], np.where(undo_a, end_b, born_b)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            live = live[go]
        return fine

    def greedy(self, word: bytes) -> list[int]:
        out, at, find, reach = [], 0, self.vocab.get, self.reach.get
        while at < len(word):
            piece = word[at:at + reach(word[at:at + 2], 1)]
            while (i := find(piece)) is None:
                piece = piece[:-1]
            out.append(i)
            at += len(piece)
        return out

    def exact(self, word: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none is left.

        A heap over a linked list keeps very long words at n log n.
        """
        ids = [self.single[b] for b in word]
        if len(ids) <= SHORT:
            return self.merged(ids)
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(m[0], i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self.merge.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merge[a, b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (m := self.merge.get((ids[x], ids[y]))):
                    heapq.heappush(heap, (m[0], x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def merged(self, ids: list[int]) -> list[int]:
        """``exact`` for a short list of ids, changed in place."""
        find, none = self.joined.get, FAR << 32
        ranks = [find(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i] = best & 0xFFFFFFFF
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def learn(self, new: list[str]) -> None:
        """Encode words not met before."""
        raw = [w.encode() for w in new]
        tokens = [self.greedy(w) for w in raw]
        flat = np.array([t for ts in tokens for t in ts], np.int64)
        owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        inner = owner[1:] == owner[:-1]
        wrong = owner[:-1][inner][~self.compatible(flat[:-1][inner], flat[1:][inner])]
        for i in set(wrong.tolist()):
            tokens[i] = self.exact(raw[i])
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, tokens))

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text])).tolist()

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text; new words are learnt for many texts at once."""
        waiting, size = [], 0
        for text in texts:
            parts = self.cut.split(text) if self.cut else [text]
            waiting.append([[p] if p in self.special else self.words.findall(p) for p in parts])
            size += len(text)
            if size > STRETCH:
                yield from self._emit(waiting)
                waiting, size = [], 0
        yield from self._emit(waiting)

    def _emit(self, waiting: list[list[list[str]]]) -> Iterator[np.ndarray]:
        if self.held > MAX_CACHED:
            self.known.clear()
            self.held = 0
        if not self.known:
            self.known.update((text, np.int32(i).tobytes()) for text, i in self.special.items())
        new = {w for parts in waiting for words in parts for w in words if w not in self.known}
        self.held += sum(map(len, new))
        self.learn(list(new))
        for parts in waiting:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chain.from_iterable(parts))), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    with open(path, encoding="utf-8") as f:
        return Codec(f.read())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` plus ``ids`` (array of token ids); null text gives an empty array.

    ``tokenizer`` is a file that every worker can read.
    """
    path = tokenizer or default_tokenizer()
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(path)
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                yield pd.Series(list(codec.encode_all(t or "" for t in texts[at:at + ROWS])), dtype=object)

    return docs.withColumn("ids", encode("text"))


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    path = tokenizer or default_tokenizer()
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        codec, rows = load_codec(path), []
        for ids in map(np.ndarray.tolist, codec.encode_all(t or "" for t in texts)):
            rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")

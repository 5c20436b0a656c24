"""Interpolated modified Kneser-Ney bigram model for scoring documents.

Spark counts the bigrams of the training rows.  The counts are written as
sorted arrays of hashes, in buckets, to the shared scratch folder, and workers
map those files into memory, so a worker reads only the pages it needs.  The
scratch folder must be mounted on all workers as a file system.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import ship_package, stored
from aerolake.sources.tables import fresh_lake

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the start as a context and for the end as a token.
EDGE = np.uint64(1)
#: Characters of text counted or scored at a time, which bounds a worker's memory.
PART = 2_000_000
#: Rows of the model packed at a time.
BLOCK = 2**20


def token_hashes(text: str | None) -> np.ndarray:
    """Edge mark, then the hash of each lower-cased word, then the edge mark again."""
    found = (text or "").encode().lower().split()
    return np.concatenate([[EDGE], np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)), [EDGE]])


def small_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in order, in parts with less than ``PART`` characters after their first text."""
    for batch in batches:
        size = np.cumsum([len(t or "") for t in batch["text"]], dtype=np.int64)
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(size // PART)) + 1):
            yield batch.iloc[rows]


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    x = (before ^ (before >> np.uint64(31))) * MIX + word
    return (x ^ (x >> np.uint64(29))) * MIX


def count_bigrams(docs: DataFrame) -> DataFrame:
    """``before, word, n`` for all neighbouring tokens of ``text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_parts(batches):
            h = [token_hashes(t) for t in batch["text"]]
            if h:
                before, word = np.concatenate([x[:-1] for x in h]).view(np.int64), np.concatenate([x[1:] for x in h]).view(np.int64)
                order = np.lexsort((word, before))
                before, word = before[order], word[order]
                first = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])])
                yield pd.DataFrame({"before": before[first], "word": word[first], "n": np.diff(np.r_[first, len(order)])})

    return (docs.select("text").mapInPandas(run, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def discounts(table: DataFrame, column: str) -> list[float]:
    """Discounts for counts of 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n = [float(x) for x in table.agg(*[F.count_if(F.col(column) == i) for i in range(1, 5)]).first()]
    if 0 in n:
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]


def _planes(values: np.ndarray) -> bytes:
    """``values`` byte by byte of significance, which packs well when they are sorted or small."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _write_arrays(table: DataFrame, key: str, values: dict[str, str], folder: str, buckets: int) -> set[int]:
    """Write ``table`` as sorted arrays, one set of files per bucket of ``key``; returns the buckets that have rows.

    Rows travel to their bucket as packed arrays, which takes about half the disk of single rows.
    """
    kinds = {key: "int64", **values}

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush(held: list) -> pd.DataFrame:
            rows = pd.concat(held)
            bucket = np.mod(rows[key].to_numpy(), buckets)
            order = np.lexsort((rows[key].to_numpy().view(np.uint64), bucket))
            bucket, columns = bucket[order], [rows[name].to_numpy(kind)[order] for name, kind in kinds.items()]
            cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
            return pd.DataFrame({"bucket": bucket[cuts[:-1]], "arrays": [[_planes(c[i:j]) for c in columns] for i, j in zip(cuts[:-1], cuts[1:])]})

        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size >= BLOCK:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: dict[int, list] = {}
        for batch in batches:
            for b, arrays in zip(batch["bucket"], batch["arrays"]):
                parts.setdefault(b, []).append(arrays)
        for b, blocks in parts.items():
            columns = [np.concatenate([_values(x[i], kind) for x in blocks]) for i, kind in enumerate(kinds.values())]
            order = np.argsort(columns[0])
            for name, column in zip(kinds, columns):
                own = f"{folder}/{uuid.uuid4().hex}.part"
                with open(own, "wb") as f:
                    np.save(f, column[order])
                os.replace(own, f"{folder}/{b}.{name}.npy")  # a repeated task writes the same file
            yield pd.DataFrame({"bucket": [b]})

    packed = table.select(*kinds).mapInPandas(pack, "bucket int, arrays array<binary>")
    done = packed.repartition(buckets, "bucket").mapInPandas(run, "bucket int")
    return {row.bucket for row in done.collect()}


class Arrays:
    """Memory-mapped lookups in what ``_write_arrays`` wrote.

    ``filled`` are the buckets that have rows; a lost file of one is an error.
    """

    def __init__(self, folder: str, key: str, values: list[str], buckets: int, filled: set[int]):
        self.folder, self.key, self.values, self.buckets, self.filled, self.open = folder, key, values, buckets, filled, {}

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        """Values of each key; 0 where it is absent."""
        distinct, back = np.unique(keys, return_inverse=True)
        found = [np.zeros(len(distinct)) for _ in self.values]
        bucket = np.mod(distinct, self.buckets)
        order = np.argsort(bucket, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(at) and (files := self._files(int(bucket[at[0]]))):
                where = np.minimum(np.searchsorted(files[0], distinct[at]), len(files[0]) - 1)
                hit = files[0][where] == distinct[at]
                for f, values in zip(found, files[1:]):
                    f[at[hit]] = values[where[hit]]
        return [f[back] for f in found]

    def _files(self, b: int):
        if b not in self.open:
            paths = [f"{self.folder}/{b}.{n}.npy" for n in (self.key, *self.values)]
            self.open[b] = [np.load(p, mmap_mode="r") for p in paths] if b in self.filled else None
        return self.open[b]


def _with_pair(pairs: DataFrame) -> DataFrame:
    """``pair`` (hash of both tokens) and ``n``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            pair = pair_hashes(b["before"].to_numpy(np.int64).view(np.uint64), b["word"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"pair": pair.view(np.int64), "n": b["n"]})

    return pairs.mapInPandas(run, "pair long, n long")


def score(docs: DataFrame, bucket_pairs: int = 2_000_000) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per document.

    Learns from rows whose ``held_out`` is false.  ``score`` is the model's log10
    probability of the text with its end; ``base_score`` that of single-word
    counts with one added.  Null text is empty: its end is its only token.
    Without training rows every word is equally (un)likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    pairs = stored(count_bigrams(docs.filter(~F.col("held_out"))), "bigrams")
    d2 = discounts(pairs, "n")
    off = lambda c, d: F.when(F.col(c) == 1, d[0]).when(F.col(c) == 2, d[1]).otherwise(d[2])
    words = stored(pairs.groupBy("word").agg(F.sum("n").alias("seen"), F.count(F.lit(1)).alias("contexts")), "words")
    d1 = discounts(words, "contexts")
    total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("contexts"), F.lit(0)),
                      F.coalesce(F.sum(off("contexts", d1)), F.lit(0.0)), F.coalesce(F.max("seen"), F.lit(0))).first()
    vocab, tokens, kinds, freed, most = total
    spread = (freed / kinds if kinds else 1.0) / (vocab + 1)
    contexts = pairs.groupBy("before").agg(F.sum("n").alias("total"), F.sum(off("n", d2)).alias("freed"))
    lake = fresh_lake(spark, "language-model")
    folder = urlparse(lake.root).path
    os.makedirs(folder)
    buckets = max(1, -(-kinds // bucket_pairs))
    filled_words = _write_arrays(words.withColumn("low", (F.col("contexts") - off("contexts", d1)) / F.lit(float(kinds or 1)) + spread),
                                 "word", {"seen": "int64", "low": "float64"}, folder, buckets)
    filled_contexts = _write_arrays(contexts, "before", {"total": "int64", "freed": "float64"}, folder, buckets)
    # No pair is more frequent than the most frequent word.
    width = "int32" if most < 2**31 else "int64"
    filled_pairs = _write_arrays(_with_pair(pairs), "pair", {"n": width}, folder, buckets)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        in_words = Arrays(folder, "word", ["seen", "low"], buckets, filled_words)
        in_contexts = Arrays(folder, "before", ["total", "freed"], buckets, filled_contexts)
        in_pairs = Arrays(folder, "pair", ["n"], buckets, filled_pairs)
        for batch in small_parts(batches):
            h = [token_hashes(t) for t in batch["text"]]
            if not h:
                continue
            before, word = np.concatenate([x[:-1] for x in h]), np.concatenate([x[1:] for x in h])
            seen, low = in_words(word.view(np.int64))
            low = np.where(seen > 0, low, spread)
            all_, freed_ = in_contexts(before.view(np.int64))
            (n,) = in_pairs(pair_hashes(before, word).view(np.int64))
            cut = np.where(n > 0, np.choose(np.clip(n, 1, 3).astype(int) - 1, d2), 0)
            p = np.where(all_ > 0, (n - cut + freed_ * low) / np.maximum(all_, 1), low)
            base = np.log10((seen + 1) / (tokens + vocab + 1))
            starts = np.cumsum([0] + [len(x) - 1 for x in h[:-1]])
            yield batch.drop(columns="text").assign(n_tokens=[len(x) - 1 for x in h], n_known=np.add.reduceat((seen > 0).astype(np.int64), starts),
                               train_tokens=tokens, base_score=np.add.reduceat(base, starts),
                               score=np.add.reduceat(np.log10(p), starts))

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

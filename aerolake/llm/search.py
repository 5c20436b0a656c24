"""Ranked lexical search over an index whose postings are layered by document length.

A document's length enters its score only through the normaliser ``m``.  Within
a block of documents, those with equal ``m`` form a stratum, and a term's
postings are sorted by stratum and then by how often the document holds the
term.  The weight of a posting is thus computed once per run of equal ``m`` and
count, and a stratum's best possible score tells whether it needs a visit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import nsmallest
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.text import ship_package, stored

#: A term is a run of characters other than ASCII signs, spaces and controls.
#: Maps A-Z to lower case and every ASCII byte outside terms to a space.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
#: Text of one block of the index, in bytes.
BLOCK_BYTES = 16_000_000
#: Queries searched in one pass over the index.
QUERIES = 2_000


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What one posting adds to a score, before the weight of its term."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class Index:
    """``postings`` holds a row per block and term, and one per block with a null term for its documents."""

    postings: DataFrame
    documents: int
    id_type: T.DataType


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values.astype(np.int32)))


def _index_block(block: int, ids: list, id_type: pa.DataType, texts: list[list[bytes]], norm: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    documents, length = norm
    n = np.array([len(t) for t in texts], np.int64)
    m = np.array([25 + 75 * int(x) * documents // length for x in n], np.int64)
    order = np.argsort(m, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    codes, names = pd.factorize(np.array([t for words in texts for t in words], object))
    seen, tf = np.unique(codes * len(n) + np.repeat(place, n), return_counts=True)
    term, doc = seen // len(n), seen % len(n)
    by_tf = np.lexsort((tf, m[order][doc], term))
    term, doc, tf, layer = term[by_tf], doc[by_tf], tf[by_tf], m[order][doc[by_tf]]
    new_run = np.concatenate([[True], (np.diff(term) | np.diff(layer) | np.diff(tf)) != 0])
    runs = np.flatnonzero(new_run)
    run_ends = np.searchsorted(term[runs], np.arange(len(names)), side="right")
    own = pa.array([[ids[i] for i in order]], pa.list_(id_type))
    empty = pa.array([[]], pa.list_(pa.int32()))
    layout = ["block", "term", "df", "m", "tf", "size", "docs", "doc_ids"]
    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([None], pa.string()), pa.array([0], pa.int64()),
                                      pa.array([m[order].tolist()], pa.list_(pa.int32())), empty, empty, empty, own], layout)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(len(names), block)), pa.array([t.decode() for t in names], pa.string()),
        pa.array(np.bincount(term, minlength=len(names))), _lists(layer[runs], run_ends), _lists(tf[runs], run_ends),
        _lists(np.diff(np.append(runs, len(term))), run_ends),
        _lists(doc, np.searchsorted(term, np.arange(len(names)), side="right")),
        pa.nulls(len(names), pa.list_(id_type))], layout)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many rows of ``docs`` hold a term, and how many terms they hold, repeats included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(terms(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"documents": [len(n) - n.count(0)], "length": [sum(n)]})

    return tuple(docs.select("text").mapInArrow(count, "documents long, length long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first())


def build_index(docs: DataFrame) -> Index:
    """Index every row of ``docs`` (``doc_id``, ``text``) and store the index in the shared scratch folder.

    Null text and text without a term match nothing and are left out.  Repeated
    rows are documents of their own.  A task holds one block of text at a time,
    and nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    documents, length = corpus_size(docs)
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                if words:
                    ids.append(doc_id)
                    texts.append(words)
                    size += len(text.as_py())
                if size > BLOCK_BYTES:
                    yield from _index_block(block, ids, id_type, texts, (documents, length))
                    block, ids, texts, size = block + 1, [], [], 0
        if ids:
            yield from _index_block(block, ids, id_type, texts, (documents, length))

    numbers = ", ".join(f"{c} array<int>" for c in ("m", "tf", "size", "docs"))
    postings = docs.mapInArrow(run, f"block long, term string, df long, {numbers}, doc_ids array<{kind.simpleString()}>")
    return Index(stored(postings, "search-index"), documents, kind)


class Block:
    """One block of documents with the postings of some terms."""

    def __init__(self, rows: pd.DataFrame):
        head = rows[rows["term"].isna()].iloc[0]
        self.ids, m = head["doc_ids"], np.asarray(head["m"], np.int64)
        self.first = np.flatnonzero(np.concatenate([[True], np.diff(m) != 0]))  # first document of each stratum
        self.layers = m[self.first]
        self.layer_of = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(m))))
        self.terms = {}
        for r in rows[rows["term"].notna()].itertuples():
            gains = gain(np.asarray(r.tf, np.int64), np.asarray(r.m, np.int64))
            layers = np.searchsorted(self.layers, r.m)
            # Runs of a stratum rise with tf, so the last one holds its greatest gain.
            last = np.append(np.flatnonzero(np.diff(layers)), len(layers) - 1)
            self.terms[r.term] = (np.asarray(r.docs), np.repeat(gains, r.size), layers[last], gains[last])

    def best(self, weights: dict[str, int], k: int) -> list[tuple]:
        """The ``k`` best ``(-score, id is null, id)`` above 0, best first."""
        found = [(w, *self.terms[t]) for t, w in weights.items() if w and t in self.terms]
        bounds = np.zeros(len(self.layers), np.int64)
        for w, _, _, layers, gains in found:
            bounds[layers] += w * gains
        order = np.argsort(-bounds, kind="stable")
        sizes = np.diff(np.append(self.first, len(self.layer_of)))[order]
        # Visit the most promising strata first, then twice as many each time.
        scores, at, floor = np.zeros(len(self.layer_of), np.int64), 0, 1
        until = int(np.searchsorted(np.cumsum(sizes), 20 * k)) + 1
        while at < len(order) and bounds[order[at]] >= floor:
            visit = np.zeros(len(order), bool)
            visit[order[at:until]] = True
            visit &= bounds >= floor
            for w, docs, gains, _, _ in found:
                inside = visit[self.layer_of[docs]]
                scores[docs[inside]] += w * gains[inside]
            at, until = until, 4 * until
            if len(scores) >= k:
                floor = max(1, int(np.partition(scores, -k)[-k]))
        return nsmallest(k, ((-int(scores[i]), self.ids[i] is None, self.ids[i]) for i in np.flatnonzero(scores >= floor)))


def _search(index: Index, queries: list[tuple], id_type: str, k: int) -> DataFrame:
    spark = index.postings.sparkSession
    counted = [(i, item, Counter(t.decode() for t in terms(text))) for i, (item, text) in enumerate(queries)]
    wanted = spark.createDataFrame([(t,) for t in {t for _, _, c in counted for t in c}], "term string")
    known = index.postings.join(F.broadcast(wanted), "term", "left_semi")
    found = {r.term: r.df for r in known.groupBy("term").agg(F.sum("df").alias("df")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1))) for t, df in found.items()}
    asked = [(i, item, {t: n * weight[t] for t, n in c.items() if t in weight}) for i, item, c in counted]
    shared = spark.sparkContext.broadcast(asked)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        out = [(i, item, doc, -score) for i, item, w in shared.value for score, _, doc in block.best(w, k)]
        return pd.DataFrame(out, columns=["query", "item_id", "doc_id", "score"])

    kind = index.id_type.simpleString()
    best = (known.unionByName(index.postings.filter(F.col("term").isNull())).groupBy("block")
            .applyInPandas(run, f"query long, item_id {id_type}, doc_id {kind}, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each row of ``items`` (``item_id``, ``text``).

    Documents with equal scores come by rising id, a null id last.  Items without
    a term that any document holds give no rows; a repeated item is answered
    each time.  Every document is searched, block by block.  Items are taken
    ``QUERIES`` at a time, so any number of them stays within bounds.
    """
    ship_package(items.sparkSession)
    kind = items.schema["item_id"].dataType.simpleString()
    rows = ((r.item_id, r.text) for r in items.select("item_id", "text").toLocalIterator())
    parts = []
    while queries := list(islice(rows, QUERIES)):
        parts.append(_search(index, queries, kind, k).select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {index.id_type.simpleString()}, score long")
    return reduce(DataFrame.unionByName, parts)

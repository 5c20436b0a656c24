"""Phrases whose words keep company more often than chance, from automata of counted word sequences.

A shard's sequences of one to three words are sorted and written as an acyclic
automaton with weights: one arc for each sequence, which extends the one before
it, so shared beginnings are stored once.  Automata of one range of beginnings
are then united, adding the weights of equal paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.text import ship_package, stored

#: Sequences do not cross these marks.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(46 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Text counted together, in characters.
SHARD = 8_000_000
#: Text whose sequences make up one range, in characters.
RANGE = 4_000_000
# The words of an automaton, joined by spaces, and for each arc its word's number times four plus its depth.
ARCS = "lang string, part long, words string, arcs array<int>, weight array<int>"


def tokens(text: str | None) -> list[bytes]:
    """Words of a text in lower case, and ``.`` wherever a piece ends."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).replace(b".", b" . ").split() + [b"."]


def count_sequences(words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, sorted sequences of up to three of them (-1 for none) and their counts."""
    codes, names = pd.factorize(np.array(words, object), sort=True)
    names, width = list(names), len(names)
    stop = names.index(b".")
    here = np.flatnonzero(codes != stop)
    one, n1 = np.unique(codes[here], return_counts=True)
    here = here[codes[here + 1] != stop]  # the last token is a stop
    pair = codes[here] * width + codes[here + 1]
    two, second, n2 = np.unique(pair, return_inverse=True, return_counts=True)
    longer = codes[here + 2] != stop if len(here) else np.zeros(0, bool)
    three, n3 = np.unique(second[longer] * width + codes[here[longer] + 2], return_counts=True)
    rows = np.concatenate([np.stack([one, np.full_like(one, -1), np.full_like(one, -1)]),
                           np.stack([two // width, two % width, np.full_like(two, -1)]),
                           np.stack([two[three // width] // width, two[three // width] % width, three % width])], axis=1)
    return names, rows, np.concatenate([n1, n2, n3])


def automata(lang: str, words: list[bytes], parts: int) -> pa.RecordBatch | None:
    """One row per range of beginnings: its words, and its arcs in the order of the sorted sequences."""
    names, rows, n = count_sequences(words)
    if not len(n):
        return None
    mark = pd.util.hash_array(np.array([w.decode() for w in names], object), categorize=False)
    # One-word sequences go by their word and longer ones by two, which splits frequent words.
    key = mark[rows[0]] + np.where(rows[1] >= 0, mark[rows[1]] * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
    part = (key % np.uint64(parts)).astype(np.int64)
    # The first arc of a beginning must exist in each range that needs it; elsewhere it has no weight.
    heads = np.unique(part[rows[1] >= 0] * len(names) + rows[0][rows[1] >= 0])
    held = part[rows[1] < 0] * len(names) + rows[0][rows[1] < 0]
    heads = np.setdiff1d(heads, held, assume_unique=True)
    none = np.full_like(heads, -1)
    rows = np.concatenate([rows, np.stack([heads % len(names), none, none])], axis=1)
    part, n = np.concatenate([part, heads // len(names)]), np.concatenate([n, np.zeros_like(heads)])
    order = np.lexsort((rows[2], rows[1], rows[0], part))
    rows, part, n = rows[:, order], part[order], n[order]
    depth = (rows >= 0).sum(axis=0)
    last = rows[depth - 1, np.arange(len(depth))]
    used, word = np.unique(part * len(names) + last, return_inverse=True)
    found = np.unique(part)
    first_word = np.searchsorted(used // len(names), found)
    word = word - first_word[np.searchsorted(found, part)]
    texts, ends = [names[i].decode() for i in (used % len(names)).tolist()], np.append(first_word, len(used)).tolist()
    joined = [" ".join(texts[i:j]) for i, j in zip(ends, ends[1:])]
    starts = np.append(np.searchsorted(part, found), len(part)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (4 * word + depth, n)]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(joined, pa.string()), *lists],
                                      ["lang", "part", "words", "arcs", "weight"])


def unite(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, sequences and summed weights of several automata of one range."""
    codes, names = pd.factorize(np.array(" ".join(rows["words"]).split(" "), object))
    sizes = rows["words"].str.count(" ").to_numpy() + 1
    start = np.repeat(np.cumsum(sizes) - sizes, rows["arcs"].str.len())
    arcs, weight = np.concatenate(rows["arcs"].to_list()), np.concatenate(rows["weight"].to_list()).astype(np.int64)
    depth, word = arcs & 3, codes[(arcs >> 2) + start]
    # An arc continues the latest arcs of smaller depth.
    at = np.arange(len(word))
    path = np.stack([np.where(depth >= d, word[np.maximum.accumulate(np.where(depth == d, at, 0))], -1) for d in (1, 2, 3)])
    order = np.lexsort(path[::-1])
    path, weight = path[:, order], weight[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(path) != 0).any(axis=0)]))
    return names, path[:, first], np.add.reduceat(weight, first)


def frequent_sequences(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, n``: sequences of up to three words found ``least`` times or more.

    A row of size 0 for each range adds up to all words of the language.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    length = docs.agg(F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0))).first()[0]
    parts = 1 + length // RANGE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                held.setdefault(lang, []).extend(tokens(text))
                size += len(text or "")
                if size > SHARD:
                    yield from filter(None, (automata(k, w, parts) for k, w in held.items()))
                    held, size = {}, 0
        yield from filter(None, (automata(k, w, parts) for k, w in held.items()))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        names, path, n = unite(rows)
        size = (path >= 0).sum(axis=0)
        keep = np.flatnonzero(n >= least)
        phrases = [" ".join(names[p[:s]]) for p, s in zip(path.T[keep], size[keep])]
        out = pd.DataFrame({"phrase": phrases, "size": size[keep], "n": n[keep]})
        out.loc[len(out)] = ["", 0, n[size == 1].sum()]
        return out.assign(lang=rows["lang"].iloc[0])[["lang", "phrase", "size", "n"]]

    return (docs.mapInArrow(count, ARCS).groupBy("lang", "part")
            .applyInPandas(add, "lang string, phrase string, size int, n long"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, swallowed: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words per language.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut where they
    explain it best, ``n`` all words of the language, and ``score`` is
    ``1000000 * a * a / (l * r)``, rounded down.  Phrases found fewer than
    ``least`` times are left out, and so are those that a longer phrase makes
    up to ``swallowed`` percent or more.  Null text has no words and a null
    language counts as ``und``; repeated rows count each time.

    A part is at least as frequent as its phrase, so the counts of all parts are
    among the frequent sequences.
    """
    found = stored(frequent_sequences(docs, least), "sequences")
    total = found.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = found.filter("size > 0")
    words = F.split("phrase", " ")
    # Two words at the start and at the end of each phrase of three.
    inner = (counts.filter("size = 3").select("lang", "n", F.explode(F.array(F.slice(words, 1, 2), F.slice(words, 2, 2))).alias("w"))
             .groupBy("lang", F.array_join("w", " ").alias("phrase")).agg(F.max("n").alias("longer")))
    phrases = (counts.filter("size > 1").withColumnRenamed("n", "a").join(inner, ["lang", "phrase"], "left")
               .filter(F.coalesce(100 * F.col("longer") < swallowed * F.col("a"), F.lit(True))))
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in "alr"}
    score = F.expr(f"({whole['a']} * {whole['a']} * CAST(1000000 AS DECIMAL(7, 0))) DIV ({whole['l']} * {whole['r']})")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

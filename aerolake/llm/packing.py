"""Token documents packed into rows of fixed length, best fit first.

Documents longer than a row are cut into consecutive pieces, so no token is
lost.  Within a block of pieces the longest go first, each into the fullest row
that still has room, found through a segment tree over the free space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aerolake.llm.bpe import default_tokenizer, load_codec
from aerolake.llm.text import ship_package


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Rows of indexes into ``lengths`` (each 1 to ``room``) by best-fit decreasing."""
    base = 1 << room.bit_length()
    tree = [0] * (2 * base)  # how many rows have this much space left, summed upwards
    rows: list[list[int]] = []
    having: list[list[int]] = [[] for _ in range(room + 1)]

    def change(space: int, by: int) -> None:
        at = space + base
        while at:
            tree[at] += by
            at >>= 1

    def least_space(need: int) -> int | None:
        at = need + base
        if tree[at]:
            return need
        while at > 1 and (at & 1 or not tree[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < base:
            at = 2 * at if tree[2 * at] else 2 * at + 1
        return at - base

    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space = least_space(lengths[i])
        if space is None:
            rows.append([])
            row, space = len(rows) - 1, room
        else:
            row = having[space].pop()
            change(space, -1)
        rows[row].append(i)
        having[space - lengths[i]].append(row)
        change(space - lengths[i], 1)
    return rows


def pack(docs: DataFrame, tokenizer: str | None = None, room: int = 2048, block_tokens: int = 2_000_000,
         pad: int = 50256) -> DataFrame:
    """One row per packed sequence of ``room`` token ids.

    ``doc_ids`` and ``starts`` (offset in the document) name the segments,
    ``cu_seqlens`` their cumulative lengths and ``position_ids`` restart at 0 in
    each.  Unused space holds ``pad``, outside every segment.  Documents without
    tokens appear in no row.  A task holds one block of tokens at a time.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, part, made = load_codec(path), TaskContext.get().partitionId(), 0
        pieces: list[tuple] = []

        def flush() -> pd.DataFrame:
            nonlocal made
            out = []
            for row in best_fit([len(p[2]) for p in pieces], room):
                inside = [pieces[i] for i in row]
                ids, positions = np.full(room, pad, np.int32), np.zeros(room, np.int32)
                ends = np.cumsum([0] + [len(p[2]) for p in inside])
                for p, at in zip(inside, ends):
                    ids[at:at + len(p[2])] = p[2]
                    positions[at:at + len(p[2])] = np.arange(len(p[2]))
                out.append(((part << 33) + made, [p[0] for p in inside], [p[1] for p in inside], ids, ends, positions))
                made += 1
            pieces.clear()
            return pd.DataFrame(out, columns=["sequence_id", "doc_ids", "starts", "input_ids", "cu_seqlens", "position_ids"])

        held = 0
        for batch in batches:
            encoded = codec.encode_all(text or "" for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].astype(object), encoded):
                for at in range(0, len(ids), room):
                    pieces.append((None if pd.isna(doc_id) else doc_id, at, ids[at:at + room]))
                held += len(ids)
                if held >= block_tokens:
                    yield flush()
                    held = 0
        if pieces:
            yield flush()

    return docs.select("doc_id", "text").mapInPandas(
        run, f"sequence_id long, doc_ids array<{kind}>, starts array<long>, input_ids array<int>, "
             "cu_seqlens array<int>, position_ids array<int>")

"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a 64-bit hash.  The splitters between shards are found by
counting the exact bytes below candidate boundaries: each round divides only
the intervals that still hold a splitter, until every splitter is within the
tolerance.  Only then do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 12


def find_splitters(df: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """Upper key bounds (exclusive, 0 to 2**60) of all shards but the last.

    ``df`` has ``key`` (0 to 2**60) and ``size``.  The driver sees at most
    ``n_shards * 2**12`` counts a round, whatever the table's size.
    """
    cells = {0: 0}  # open intervals at the current depth -> bytes below them
    depth, found, goals = 0, {}, []
    while True:
        depth += BITS
        up = 60 - depth
        cell = F.shiftright("key", up)
        rows = df if depth == BITS else df.filter(F.shiftright("key", up + BITS).isin(list(cells)))
        sums: dict[int, list] = {}
        for r in rows.groupBy(cell.alias("c")).agg(F.sum("size").alias("b")).collect():
            sums.setdefault(r.c >> BITS, []).append((r.c, r.b))
        if depth == BITS:
            total = sum(b for _, b in sums.get(0, []))
            goals = [total * i / n_shards for i in range(1, n_shards)]
            owner = dict.fromkeys(range(n_shards - 1), 0)
        still, below = {}, {}
        for i, parent in owner.items():
            inside = sorted(sums.get(parent, []))
            ends = [cells[parent] + b for b in accumulate(b for _, b in inside)]
            if not inside:
                found[i] = parent << (up + BITS)
                continue
            j = min(bisect_left(ends, goals[i]), len(ends) - 1)
            start = ends[j] - inside[j][1]
            if min(ends[j] - goals[i], goals[i] - start) <= tolerance * total / n_shards or up == 0:
                found[i] = (inside[j][0] + (ends[j] - goals[i] <= goals[i] - start)) << up
            else:
                still[i], below[inside[j][0]] = inside[j][0], start
        if not still:
            return [found[i] for i in range(n_shards - 1)]
        owner, cells = still, below


def shard_rows(df: DataFrame, n_shards: int, tolerance: float = 0.001, runs: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to ``df``.

    ``df`` has ``size`` (bytes), ``doc_id`` and ``text_crc32``, which also
    order the rows; rows alike in all three stay in one shard.  Each shard is
    numbered in ``runs`` runs, so no task sorts a whole shard.  An empty table
    gives no rows.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32", "size"), 4)
    df = df.withColumn("key", key)
    bounds = find_splitters(df, n_shards, tolerance)
    shard = sum((F.when(F.col("key") >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    df = df.withColumn("shard", shard.cast("int")).withColumn("run", F.floor(F.col("key") / (2**60 // (n_shards * runs))))
    counts = df.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # At most n_shards * (runs + 1) rows.
    starts = F.broadcast(counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "run").orderBy("key", "doc_id", "text_crc32", "size")
    return (df.withColumn("nth", F.row_number().over(order)).join(starts, ["shard", "run"])
            .withColumn("slot", F.col("start") + F.col("nth") - 1).drop("key", "run", "nth", "start"))

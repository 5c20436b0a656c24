"""Skew-safe sequence analytics per key: consecutive pairs, maximal runs, prefix maxima.

A window partitioned only by sensor puts all of a sensor's history into one
task; a single hot sensor can hold a large share of all rows.  Every helper
here therefore splits each key's sequence into time buckets of
``bucket_seconds``, runs the ordinary window inside each (key, bucket), and stitches the
bucket boundaries through small per-bucket tables, whose windows see one row
or two per bucket.  Results are exact: they equal a single window over the
whole key.

Rows with equal order values always share a bucket, because the bucket is a
function of the first order column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def add_time_buckets(df: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Add ``_bucket``, the interval of ``bucket_seconds`` that ``ts`` falls in, and deal rows by it.

    The bucket depends on the time alone, so one stray timestamp does not widen
    the others.  The explicit repartition matters: rows that arrive dealt by
    ``key`` would satisfy a window over key and bucket as they are, and leave a
    hot key in one task.
    """
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    return df.withColumn(BUCKET, bucket).repartition(key, BUCKET)


def _bucket_window(key: str, order: Sequence[str]):
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str],
                      bucket_seconds: int) -> DataFrame:
    """Every pair of consecutive rows of a key, as ``key, prev_<c>..., <c>...``.

    Pairs inside a bucket come from ``lag``; the pair that straddles two
    buckets joins the last row of one with the first row of the next non-empty
    bucket, found from a table of two rows per bucket.
    """
    b = add_time_buckets(df, key, order[0], bucket_seconds)
    w = _bucket_window(key, order)
    marked = b.select(key, BUCKET, *cols,
                      *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
                      F.row_number().over(w).alias("_rn"),
                      F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    inner = marked.filter(F.col("_rn") > 1).select(key, *[f"prev_{c}" for c in cols], *cols)
    edges = marked.filter((F.col("_rn") == 1) | F.col("_last"))
    firsts = edges.filter(F.col("_rn") == 1).select(key, BUCKET, *cols)
    lasts = edges.filter(F.col("_last")).select(key, BUCKET, *[F.col(c).alias(f"_l_{c}") for c in cols])
    wb = Window.partitionBy(key).orderBy(BUCKET)
    prev_last = lasts.select(key, F.lead(BUCKET).over(wb).alias(BUCKET),
                             *[F.col(f"_l_{c}").alias(f"prev_{c}") for c in cols])
    across = firsts.join(prev_last.filter(F.col(BUCKET).isNotNull()), [key, BUCKET]).select(
        key, *[f"prev_{c}" for c in cols], *cols)
    return inner.unionByName(across)


@dataclass(frozen=True)
class RunAgg:
    """An aggregate of a run: computed per fragment, then merged across fragments."""

    name: str
    per_row: Column
    merge: Callable[[Column], Column]


def maximal_runs(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                 joins_previous: Callable[[dict, dict], Column], aggs: Sequence[RunAgg],
                 bucket_seconds: int, min_len: int = 1) -> DataFrame:
    """Maximal runs of consecutive rows of a key in which each row joins the previous one.

    ``joins_previous(prev, cur)`` gets dicts of the ``carry`` columns of the
    previous and the current row and says whether the current row continues
    the run.  Inside a bucket, run fragments are numbered by a running sum of
    run starts and aggregated in place (the data is already partitioned by
    key and bucket, so no shuffle is added).  A fragment that touches neither
    end of its bucket is a whole run.  Only the first and last fragment of
    each bucket can continue across a boundary; those are merged per key in a
    window over at most two rows per bucket.  Output: ``key`` and the
    ``aggs``, for runs of at least ``min_len`` rows (``_len``).
    """
    b = add_time_buckets(df, key, order[0], bucket_seconds)
    w = _bucket_window(key, order)
    whole = Window.partitionBy(key, BUCKET)
    prev = {c: F.lag(c).over(w) for c in carry}
    cur = {c: F.col(c) for c in carry}
    first_row = F.row_number().over(w) == 1
    start = F.when(first_row, True).otherwise(~F.coalesce(joins_previous(prev, cur), F.lit(False)))
    staged = b.withColumn("_start", start.cast("int"))
    staged = staged.withColumn("_frag", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    staged = staged.withColumn("_nfrag", F.sum("_start").over(whole))
    staged = staged.withColumn("_frag_last_row", F.coalesce(F.lead("_start").over(w) == 1, F.lit(True)))
    row_aggs = [a.per_row.alias(a.name) for a in aggs]
    entry = [F.max(F.when(F.col("_start") == 1, F.col(c))).alias(f"_in_{c}") for c in carry]
    exit_ = [F.max(F.when(F.col("_frag_last_row"), F.col(c))).alias(f"_out_{c}") for c in carry]
    frags = (staged.groupBy(key, BUCKET, "_frag")
             .agg(F.count(F.lit(1)).alias("_len"), F.max("_nfrag").alias("_nfrag"),
                  *row_aggs, *entry, *exit_))
    edge = (F.col("_frag") == 1) | (F.col("_frag") == F.col("_nfrag"))
    names = [a.name for a in aggs]
    # One pass over the fragments: boundary fragments of a key share one
    # window partition (group -1, two rows per bucket at most), and interior
    # fragments stay in their bucket's partition, where each is a run alone.
    frags = frags.withColumn("_edge", edge).withColumn("_grp", F.when(edge, F.lit(-1)).otherwise(F.col(BUCKET)))
    wb = Window.partitionBy(key, "_grp").orderBy(BUCKET, "_frag")
    prev_out = {c: F.lag(f"_out_{c}").over(wb) for c in carry}
    cur_in = {c: F.col(f"_in_{c}") for c in carry}
    continues = (F.col("_edge") & (F.col("_frag") == 1) & F.lag(F.lit(True)).over(wb).isNotNull()
                 & F.coalesce(joins_previous(prev_out, cur_in), F.lit(False)))
    return (frags.withColumn("_new", (~continues).cast("int"))
            .withColumn("_run", F.sum("_new").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(key, "_grp", "_run")
            .agg(F.sum("_len").alias("_len"), *[a.merge(F.col(a.name)).alias(a.name) for a in aggs])
            .filter(F.col("_len") >= min_len)
            .select(key, "_len", *names))


def exclusive_prefix_max(df: DataFrame, key: str, order: Sequence[str], value: str,
                         bucket_seconds: int, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key (NULL if none).

    Inside a bucket a running ``max`` over the preceding rows; across buckets
    the running maximum of earlier buckets' maxima, from a table of one row
    per bucket joined back on (key, bucket).
    """
    b = add_time_buckets(df, key, order[0], bucket_seconds)
    w = _bucket_window(key, order)
    local = b.withColumn("_local", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    per_bucket = b.groupBy(key, BUCKET).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, BUCKET, F.max("_bmax").over(wb).alias("_carry"))
    return (local.join(carried, [key, BUCKET], "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_local", "_carry", BUCKET))


def with_neighbours(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], count: int,
                    bucket_seconds: int, out: str) -> DataFrame:
    """Add ``out``: ``cols`` of up to ``count`` rows before and as many after each row of a key.

    ``out`` is an array of structs in the order of the rows, without the row
    itself.  Rows near the ends of a bucket take the missing neighbours from a
    table of ``2 * count`` rows per bucket; ``count`` non-empty buckets to
    either side always hold enough.
    """
    b = add_time_buckets(df, key, order[0], bucket_seconds)
    w = _bucket_window(key, order)
    row = F.struct(*cols)
    back = Window.partitionBy(key, BUCKET).orderBy(*[F.desc(c) for c in order])
    local = b.select("*", F.collect_list(row).over(w.rowsBetween(-count, -1)).alias("_before"),
                     F.collect_list(row).over(w.rowsBetween(1, count)).alias("_after"),
                     F.row_number().over(w).alias("_from_start"), F.row_number().over(back).alias("_from_end"))

    def edge(position: str):
        near = F.when(F.col(position) <= count, F.struct(*order, row.alias("_row")))
        return F.transform(F.array_sort(F.collect_list(near)), lambda x: x["_row"])

    edges = (local.filter((F.col("_from_start") <= count) | (F.col("_from_end") <= count))
             .groupBy(key, BUCKET).agg(edge("_from_start").alias("_head"), edge("_from_end").alias("_tail")))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    around = edges.select(key, BUCKET,
                          F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-count, -1))).alias("_earlier"),
                          F.flatten(F.collect_list("_head").over(wb.rowsBetween(1, count))).alias("_later"))
    before = F.concat("_earlier", "_before")
    kept = F.least(F.size(before), F.lit(count))
    return (local.join(around, [key, BUCKET])
            .withColumn(out, F.concat(F.slice(before, F.size(before) - kept + 1, kept),
                                      F.slice(F.concat("_after", "_later"), 1, count)))
            .drop("_before", "_after", "_from_start", "_from_end", "_earlier", "_later", BUCKET))

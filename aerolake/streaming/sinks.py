"""Streaming sinks: append layers, whole-table snapshots and upserts by key.

Every query has its own checkpoint outside the table it writes, so a restart
resumes where the last committed micro-batch ended and no row is lost or
written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerolake.sources.tables import Lake, read_table, remove_own_snapshot, write_snapshot

# Snapshots of a replaced-whole layer kept by a running query; older ones that
# the same run wrote are removed, so readers never list an ever-growing folder.
KEEP_SNAPSHOTS = 3


class _OwnSnapshots:
    """Snapshot folders one query run has written, oldest first."""

    def __init__(self, keep: int = KEEP_SNAPSHOTS):
        self.keep, self.written = keep, []

    def wrote(self, spark, folder: str | None) -> None:
        if folder is None:
            return
        self.written.append(folder)
        while len(self.written) > self.keep:
            remove_own_snapshot(spark, self.written.pop(0))


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_append(df: DataFrame, lake: Lake, name: str, trigger: dict | None = None,
                 query_name: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Append each micro-batch of ``df`` to layer ``name`` exactly once."""
    writer = (df.writeStream.format(lake.fmt).outputMode("append")
              .option("checkpointLocation", lake.checkpoint(checkpoint or name)))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start(lake.table(name))


def start_snapshot(df: DataFrame, lake: Lake, name: str, trigger: dict | None = None,
                   query_name: str | None = None) -> StreamingQuery:
    """Replace layer ``name`` with the whole aggregate ``df`` on every micro-batch.

    ``df`` is a streaming aggregate run in complete mode; its state lives in
    the checkpoint.  Parquet has no atomic overwrite, so each micro-batch is
    written as a new numbered snapshot that readers pick up once complete.
    """
    own = _OwnSnapshots()

    def write(batch: DataFrame, batch_id: int) -> None:
        own.wrote(batch.sparkSession, write_snapshot(batch, lake, name, batch_id + 1))

    writer = (df.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", lake.checkpoint(name)))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def start_upsert(updates: DataFrame, lake: Lake, name: str, keys: Sequence[str],
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Upsert each micro-batch's updated rows into layer ``name`` by ``keys``.

    ``updates`` is a streaming aggregate in update mode, so each batch carries
    the full current value of every key it touched; a key's row is replaced,
    and untouched keys are kept.  The merged table is written as the next
    snapshot, so a failed batch leaves the previous one in place.
    """
    schema = updates.schema
    own = _OwnSnapshots()

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_table(spark, lake, name, schema)
        kept = current.join(batch.select(*keys), list(keys), "left_anti")
        own.wrote(spark, write_snapshot(kept.unionByName(batch), lake, name, batch_id + 1))

    writer = (updates.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", lake.checkpoint(name)))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def drain(*queries: StreamingQuery) -> None:
    """Wait until each query, in order, has processed everything available, then stop it.

    Queries are given upstream first, so a downstream query drains only after
    its source has stopped growing.
    """
    for q in queries:
        if q.isActive:
            q.processAllAvailable()
        q.stop()
        exc = q.exception()
        if exc is not None:
            raise exc

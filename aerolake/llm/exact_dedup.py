"""Exact de-duplication through a stream with disk-backed keyed state.

Each distinct text is one key, its SHA-256 digest, in a RocksDB state store
that never expires.  The state keeps the row that stays (largest ``doc_id``)
and the number of copies, so documents that arrive later are settled against
all earlier ones.  Whenever a digest is hit twice the full texts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import write_scratch
from aerolake.sources.tables import fresh_lake

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition reserves several MB of disk, however small its state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _settle(spark, path: str, schema) -> DataFrame:
    """Run all waiting rows of ``path`` through the keyed state; one row per digest."""
    checkpoint = fresh_lake(spark, "copies").checkpoint("copies")
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        (spark.readStream.schema(schema).parquet(path)
         .groupBy("digest").agg(F.max("locator").alias("keep"), F.count(F.lit(1)).alias("group_size"))
         .writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    state = spark.read.format("statestore").load(checkpoint)
    keep, size = [F.col("value")[f.name] for f in state.schema["value"].dataType.fields][-2:]
    return state.select(F.col("key.digest").alias("digest"), keep.alias("keep"), size.alias("group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, row_no``.

    Null text equals empty text.  Of equal texts the row with the largest
    ``doc_id`` stays (nulls are smallest); of rows that repeat that id, one.
    An empty table gives no rows.  Two different texts with one digest stop
    the job.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    slim = docs.select(digest.alias("digest"), F.struct(
        "doc_id", F.monotonically_increasing_id().alias("row_no")).alias("locator"))
    path = write_scratch(slim, "digests")
    slim = spark.read.schema(slim.schema).parquet(path)
    groups = _settle(spark, path, slim.schema)
    clash = (docs.select(digest.alias("digest"), text.alias("t")).groupBy("digest")
             .agg(F.min("t").alias("a"), F.max("t").alias("b")).filter("a != b"))
    if not clash.isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    return slim.join(groups, "digest").select(
        "locator.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("locator.row_no") == F.col("keep.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "locator.row_no")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest ``doc_id``."""
    kept = mark_copies(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    sha = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_d"), sha.alias("_s"))
    one = rows.join(kept, F.col("_d").eqNullSafe(F.col("_id")) & (F.col("_s") == F.col("_sha")), "left_semi")
    return one.dropDuplicates(["_d", "_s"]).select("row.*")

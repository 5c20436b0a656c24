"""Tables and checkpoints: where each layer lives and how it is read and written.

A :class:`Lake` names a table root.  Each layer is a folder under
``<root>/tables`` and each streaming query owns a checkpoint under
``<root>/checkpoints``, outside every table, so a table can be rebuilt into a
new root without touching the old one.

Append layers (Bronze, Silver, quarantine) use Spark's file sink, which commits
exactly once per micro-batch through its own log.  Layers that are replaced
whole on every micro-batch (Gold) or upserted (latest sensor state) are kept as
numbered snapshots ``v=<version>.<attempt>``, each completed by a ``_SUCCESS``
marker; a reader takes the newest complete snapshot, so a failed write is
never seen, and no write ever replaces files in place.  With Delta Lake on the
classpath, ``fmt="delta"`` stores every layer as a Delta table instead.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "v="


@dataclass(frozen=True)
class Lake:
    """Folder layout of one pipeline deployment."""

    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local session), a fresh local folder is
    made and registered as the checkpoint folder, so lineage cuts and
    streaming state still have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="aerolake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_lake(spark: SparkSession, purpose: str, fmt: str = "parquet") -> Lake:
    """A new, empty table root under the shared scratch folder, unique to this run."""
    return Lake(f"{shared_scratch_root(spark)}/aerolake/{purpose}-{uuid.uuid4().hex[:12]}", fmt)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a source table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_source_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a source table stored as ``<folder>/<name>.parquet``.

    The table may be one file or a folder of part files.  Its name is given as a
    pattern, which the file source resolves anew for each micro-batch and which
    takes either form.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_table(spark: SparkSession, lake: Lake, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an append layer as a stream: its existing rows, then every later append."""
    reader = spark.readStream.format(lake.fmt)
    if lake.fmt != "delta":
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(lake.table(name))


def read_table(spark: SparkSession, lake: Lake, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Latest contents of a layer: an append table, or the newest complete snapshot.

    A layer that was never written reads as an empty frame of ``schema``.
    """
    path = lake.table(name)
    if lake.fmt == "delta":
        return spark.read.format("delta").load(path)
    snapshots = _complete_snapshots(spark, path)
    if snapshots:
        return spark.read.parquet(f"{path}/{snapshots[-1]}")
    if _exists(spark, path):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if schema is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], schema)


def snapshot_path(lake: Lake, name: str, version: int, attempt: str) -> str:
    """Folder of one write attempt of a snapshot version: ``v=<version>.<attempt>``."""
    return f"{lake.table(name)}/{SNAPSHOT_PREFIX}{version:020d}.{attempt}"


def remove_own_snapshot(spark: SparkSession, path: str) -> None:
    """Delete a snapshot folder that the calling query run wrote itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_snapshot(df: DataFrame, lake: Lake, name: str, version: int) -> str | None:
    """Write ``df`` as snapshot ``version`` of a replaced-whole layer.

    Version 0 is the empty bootstrap of a layer; micro-batch ``b`` writes
    version ``b + 1``.  Each attempt writes a folder of its own, so nothing is
    ever overwritten, and an attempt that failed half-way is simply never
    complete.  A version that already has a complete snapshot is left as it
    is, so replaying a micro-batch after a failure is harmless.  Returns the
    folder written, or None.
    """
    path = lake.table(name)
    if lake.fmt == "delta":
        df.write.format("delta").mode("overwrite").save(path)
        return None
    spark = df.sparkSession
    if any(v == version for v, _ in _complete_snapshot_dirs(spark, path)):
        return None
    target = snapshot_path(lake, name, version, uuid.uuid4().hex[:12])
    df.write.parquet(target)
    return target


def newest_version(spark: SparkSession, lake: Lake, name: str) -> int:
    """Version of the newest complete snapshot of a layer; 0 if there is none."""
    if lake.fmt == "delta":
        return 0
    return max((v for v, _ in _complete_snapshot_dirs(spark, lake.table(name))), default=0)


def replace_partitions(df: DataFrame, lake: Lake, name: str, column: str) -> None:
    """Write ``df`` over those partitions of a layer, split by ``column``, that it has rows for.

    All other partitions stay as they are.  The layer is created if missing.
    """
    (df.repartition(column).write.format(lake.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).save(lake.table(name)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _complete_snapshot_dirs(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(version, folder name) of every complete snapshot, oldest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(name[len(SNAPSHOT_PREFIX):].split(".")[0]), name))
    return sorted(found)


def _complete_snapshots(spark: SparkSession, path: str) -> list[str]:
    return [name for _, name in _complete_snapshot_dirs(spark, path)]


def ensure_table(spark: SparkSession, lake: Lake, name: str, schema: T.StructType,
                 snapshots: bool = False) -> None:
    """Create layer ``name`` empty and typed if nothing has written it yet."""
    path = lake.table(name)
    if snapshots:
        if not _complete_snapshots(spark, path):
            write_snapshot(spark.createDataFrame([], schema), lake, name, 0)
    elif not _exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if missing, so a stream can watch it before anything lands."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    Cuts the lineage of an intermediate result that several branches of a
    plan read: it is computed in one job, survives the loss of executors, and
    the read-back is a plain scan with column pruning and filter pushdown.
    The folder is new for each call and is left in place for the returned
    frame to read.
    """
    spark = df.sparkSession
    path = fresh_lake(spark, purpose).table(purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def local_snapshot_count(spark: SparkSession, lake: Lake, name: str) -> int:
    """Number of complete snapshots a replaced-whole layer holds."""
    return len(_complete_snapshots(spark, lake.table(name)))

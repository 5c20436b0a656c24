"""Replaying a table as a file stream, and the message source.

A replay lands an existing table in a folder as several files in arrival
order, so a file-source stream over it runs in bounded micro-batches: the
same shape of input a landing zone or a backfill gives a production stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of a landed file.  A file is read by one task, so a large micro-batch takes many files.
FILE_ROWS = 10_000


def files_per_trigger(cap: int) -> int:
    """Files that a micro-batch of at most ``cap`` rows is made of."""
    return max(1, cap // FILE_ROWS)


def land_as_files(df: DataFrame, path: str, rows_per_file: int,
                  order: tuple[str, ...] = ("arrival_ts", "msg_id"), files_per_task: int = 1) -> int:
    """Write ``df`` to ``path`` as files of at most ``rows_per_file`` rows, range-split by ``order``.

    Returns the number of rows landed.  One count and one write job, both
    distributed; each output task writes one contiguous range of the order, as
    about ``files_per_task`` files.
    """
    n = df.count()
    tasks = max(1, math.ceil(n / (rows_per_file * files_per_task)))
    (df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))
    return n


def land_for_triggers(df: DataFrame, path: str, cap: int) -> int:
    """Land ``df`` so that :func:`files_per_trigger` files hold at most ``cap`` rows together."""
    files = files_per_trigger(cap)
    return land_as_files(df, path, max(1, cap // files), files_per_task=files)


def message_source(spark: SparkSession, schema: T.StructType, *, path: str | None = None,
                   kafka: dict | None = None, max_messages_per_trigger: int | None = None,
                   topics: Sequence[str] | None = None) -> DataFrame:
    """The raw message stream, from a broker or from a landing folder of files.

    With ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribe``), the Kafka source is used with expired offsets tolerated,
    and the cap is ``maxOffsetsPerTrigger``; the frame is reshaped to the
    landed-message columns (``payload`` decoded from ``value``).  With
    ``path``, files are read with ``schema`` and the cap becomes a number of
    files per trigger, which must hold at most the cap (see :func:`land_for_triggers`).
    ``topics`` names the topics to take, in place of the ``subscribe`` option
    or, for files, of all topics.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").option("failOnDataLoss", "false")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        if topics is not None:
            reader = reader.option("subscribe", ",".join(topics))
        if max_messages_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_messages_per_trigger)
        raw = reader.load()
        # A broker record is named by (topic, partition, offset); its hash is the landing id.
        return raw.selectExpr("xxhash64(topic, partition, offset) AS msg_id", "topic", "partition AS broker_partition",
                              "offset AS broker_offset", "timestamp AS arrival_ts",
                              "CAST(value AS STRING) AS payload")
    reader = spark.readStream.schema(schema)
    if max_messages_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger(max_messages_per_trigger))
    messages = reader.parquet(path)
    return messages if topics is None else messages.filter(F.col("topic").isin(list(topics)))


def kafka_options(servers: str, topics: str, group: str | None = None,
                  starting_offsets: str = "earliest") -> dict:
    """Kafka source options: subscription, starting offsets, timeouts and fetch size.

    Starting offsets apply only to a query's first run; a restart resumes
    from its checkpoint.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "kafka.session.timeout.ms": "45000",
        "kafka.request.timeout.ms": "60000",
        "kafka.max.poll.interval.ms": "300000",
        "kafka.fetch.max.bytes": str(50 * 1024 * 1024),
    }
    if group:
        opts["kafka.group.id"] = group
    return opts

"""A SparkSession configured the way the pipeline expects to run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "aerolake", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Session with UTC time, adaptive execution and the UI off.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins against small runtime-measured sides into
    broadcasts.  ``shuffle_partitions`` should be sized to the data: a few
    hundred MB per partition after the map-side combine.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()

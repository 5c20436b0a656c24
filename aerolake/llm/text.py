"""Words and scratch tables shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import fresh_lake

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Array of the words of ``text``; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def write_scratch(df: DataFrame, purpose: str) -> str:
    """Write ``df`` as a new Parquet table in the shared scratch folder; returns its path."""
    path = fresh_lake(df.sparkSession, purpose).table(purpose)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once and read back, which cuts its lineage durably."""
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch(df, purpose))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        root = Path(__file__).resolve().parents[2]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/aerolake", "zip", root, "aerolake")
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)

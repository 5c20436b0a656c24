"""Mixing sources to target weights by iterative proportional fitting.

Word counts per (source, language, topic) cell are raked until their totals
match the targets of all three margins.  Documents are then sampled, or
repeated, at the rate their cell was given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.text import stored, words

MARGINS = ("source", "lang", "topic")


def text_form(text: Column) -> Column:
    """Topic by form: ``symbols``, ``numbers`` or ``prose``, from the share of such characters."""
    n = F.greatest(F.length(text), F.lit(1))
    return (F.when((n - F.length(F.translate(text, "#*$%&|<>{}=", ""))) * 50 > n, "symbols")
            .when((n - F.length(F.translate(text, "0123456789", ""))) * 50 > n, "numbers").otherwise("prose"))


def rake(cells: DataFrame, temperature: float, tolerance: float = 0.001, max_rounds: int = 60) -> DataFrame:
    """Add ``weight``: cell totals raked until all margins match their targets.

    ``cells`` has the margin columns and ``tokens``, one row per combination
    that occurs.  The target of a value is its total to the power of
    ``temperature``, so values below 1 lift small sources.  Stops when every
    margin is within ``tolerance`` of its target, or after ``max_rounds``
    (targets can contradict each other when few combinations occur).
    """
    everything = Window.partitionBy()
    df = cells.withColumn("weight", F.col("tokens").cast("double")).withColumn("total", F.sum("tokens").over(everything))
    for m in MARGINS:
        own = Window.partitionBy(m)
        df = df.withColumn("raw", F.pow(F.sum("tokens").over(own), F.lit(temperature)))
        df = df.withColumn("part", F.col("raw") / F.count(F.lit(1)).over(own))
        df = df.withColumn(f"goal_{m}", F.col("raw") * F.col("total") / F.sum("part").over(everything))
    df = stored(df.drop("raw", "part", "total"), "cells")
    for done in range(5, max_rounds + 5, 5):
        for _ in range(5):
            for m in MARGINS:
                df = df.withColumn("weight", F.col("weight") * F.col(f"goal_{m}")
                                   / F.sum("weight").over(Window.partitionBy(m)))
        df = stored(df, "cells")
        off = df.select(*[F.abs(F.sum("weight").over(Window.partitionBy(m)) / F.col(f"goal_{m}") - 1).alias(m)
                          for m in MARGINS]).agg(F.max(F.greatest(*MARGINS))).first()[0]
        if off is None or off <= tolerance:
            break
    return df


def sample_to_mix(docs: DataFrame, keep: list[str], temperature: float = 0.7, seed: int = 7) -> DataFrame:
    """``row`` (the ``keep`` columns), margins, ``n_tokens``, ``probability``, ``weight``, ``sampled`` and ``copies``.

    A cell with more words than its raked total is thinned to that total; the
    others are kept whole, and ``weight`` (1 or more) says how often their
    documents should count to reach it.  ``copies`` is how often a document
    enters the mix: 0 if not sampled, else the whole part of its weight, plus
    one as often as the rest of the weight says.  The draw is a hash of
    ``doc_id`` and text, so reruns agree.  Null source or language is a value
    of its own; documents without words count as one word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = stored(docs.select(
        F.struct(*keep).alias("row"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"), text_form(text).alias("topic"),
        F.greatest(F.size(words(text)), F.lit(1)).cast("long").alias("n_tokens"),
        F.xxhash64("doc_id", text, F.lit(seed)).alias("draw")), "mix")
    cells = rake(df.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), temperature)
    rate = F.col("weight") / F.col("tokens")
    rates = cells.select(*MARGINS, F.least(rate, F.lit(1.0)).alias("probability"), F.greatest(rate, F.lit(1.0)).alias("weight"))
    uniform = F.pmod("draw", F.lit(2**40)) / F.lit(float(2**40))
    return df.join(rates, list(MARGINS)).select(
        "row", *MARGINS, "n_tokens", "probability", "weight", (uniform < F.col("probability")).alias("sampled"),
        F.when(uniform >= F.col("probability"), 0).otherwise(
            F.floor("weight") + F.when((F.col("weight") > 1) & (uniform < F.col("weight") - F.floor("weight")), 1).otherwise(0))
        .cast("int").alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with every row dropped, kept or repeated so that word counts follow the target mix."""
    drawn = sample_to_mix(docs, docs.columns).filter("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

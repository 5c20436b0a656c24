"""Quality rules whose cutoffs provably reject few good documents.

Every document gets counts of symbols, repeated lines and repeated word
windows.  A labelled holdout then decides, per stratum (language), how strict
each rule may be: a cutoff is allowed only if an exact binomial test shows
that it rejects at most ``alpha / rules`` of the good documents.  Cutoffs are
tested from the loosest to the strictest up to the first that fails, so the
confidence is corrected for strata and rules (Bonferroni) but not for the
number of cutoffs.  The strictest allowed cutoff is used; a stratum with too
few labels gets none, so nothing of it is rejected on unproven grounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import stored, words

WINDOW = 5
#: Rules: share of a count in another, in thousandths.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}
CUTOFFS = (20, 50, 100, 150, 200, 300, 400, 500, 700)
FEATURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def with_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns) beside the counts in ``FEATURES``.

    Null text counts as empty: all counts are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.translate(s, " \t\x0b\x0c\r", "")) > 0)
    df = docs.select(F.struct(*keep).alias("row"), text.alias("text"), words(text).alias("ws"), lines.alias("lines"))
    n = F.size("ws")
    grams = F.when(n >= WINDOW, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(n - WINDOW, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.slice("ws", i + 1, WINDOW)).alias("h"), i.alias("p")))))
    df = df.select(
        "row", n.cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(grams, F.array().cast("array<struct<h:bigint,p:int>>")).alias("grams"))
    # Equal windows are neighbours once sorted by hash.
    twice = F.filter("grams", lambda g, i: F.coalesce(F.get("grams", i - 1)["h"] == g["h"], F.lit(False))
                     | F.coalesce(F.get("grams", i + 1)["h"] == g["h"], F.lit(False)))
    df = df.withColumn("at", F.sort_array(F.transform(twice, lambda g: g["p"])))
    # Each repeated window adds the words that the one before does not cover.
    covered = F.aggregate(
        "at", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")),
        lambda s: s["n"])
    return df.select("row", *FEATURES[:-1], covered.alias("n_repeat_words"))


def _share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) * 1000 / F.greatest(F.col(whole), F.lit(1))


def _binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly from the log terms."""
    step = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), F.struct(first.alias("t"), F.lit(0.0).alias("s")),
        lambda a, i: F.struct((a["t"] + F.log(F.greatest(n - i, F.lit(1)) / (i + 1)) + step).alias("t"),
                              (a["s"] + F.exp(a["t"])).alias("s")),
        lambda a: a["s"])


def fit_cutoffs(holdout: DataFrame, alpha: float, delta: float) -> DataFrame:
    """One row per stratum with the strictest allowed cutoff of each rule (null: none).

    ``holdout`` holds the good documents: ``stratum`` and the feature counts.
    """
    counts = holdout.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(_share(r) > c).alias(f"{r}_{c}") for r in RULES for c in CUTOFFS])
    strata = counts.agg(F.count(F.lit(1)).alias("n_strata"))
    risk = alpha / len(RULES)
    # A stricter cutoff rejects no fewer documents, so its test passes only if
    # those of all looser ones do: the strictest that passes ends the sequence.
    tries = F.col("n_strata") * len(RULES)
    tests = counts.join(F.broadcast(strata)).select("stratum", "n", tries.alias("tries"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{r}_{c}").alias("k"))
        for r in RULES for c in CUTOFFS])).alias("t")).select("stratum", "n", "tries", "t.*")
    # Above the mean of the binomial no bound can hold, so long sums are never formed.
    allowed = tests.filter(F.col("k") < F.col("n") * risk).filter(
        _binomial_cdf(F.col("k"), F.col("n"), risk) <= F.lit(delta) / F.col("tries"))
    return allowed.groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"cut_{r}") for r in RULES])


def judge(docs: DataFrame, labels: DataFrame, keep: list[str], alpha: float = 0.05,
          delta: float = 0.05) -> DataFrame:
    """``row`` (the ``keep`` columns), the counts, ``base_failed`` and ``kept`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  ``base_failed``
    marks documents of fewer than ten words or with over 20% of their words in
    repeated windows.  Null ids match no label; a null language is a stratum
    of its own; repeated rows are judged alike; empty tables give empty results.
    """
    names = dict.fromkeys([*keep, "doc_id", "lang"])
    judged = stored(with_features(docs, list(names)), "features")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("q")).filter("q = 1").select(F.col("doc_id").alias("good_id"))
    stratum = F.coalesce(F.col("row.lang"), F.lit(""))
    holdout = judged.select(F.col("row.doc_id").alias("id"), stratum.alias("stratum"), *FEATURES).join(
        good, F.col("id") == F.col("good_id"), "left_semi")
    # A stratum needs log(tries / delta) / risk good labels (over 300 for four
    # languages) to get a row, so this table stays far below the holdout's size.
    cuts = F.broadcast(fit_cutoffs(holdout, alpha, delta))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = [F.coalesce(_share(r) > F.col(f"cut_{r}"), F.lit(False)) for r in RULES]
    return (judged.join(cuts, stratum == F.col("stratum"), "left")
            .select(F.struct(*[F.col("row")[c].alias(c) for c in keep]).alias("row"), *FEATURES,
                    failed.alias("base_failed"), (~(failed | over[0] | over[1] | over[2])).alias("kept")))

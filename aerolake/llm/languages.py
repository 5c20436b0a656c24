"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text import ship_package

SIZES = (1, 2, 3)
#: Buckets that n-grams are hashed into; fewer if there are very many languages.
BUCKETS = 1 << 15
#: Most entries of the broadcast matrix (4 bytes each).
MATRIX = 1 << 25
#: Characters looked at together.
STRETCH = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every n-gram of letters in lower case.

    Anything between two words counts as one space, and every text starts with one.
    """
    texts = [" " + t.lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1] | (owner[1:] != owner[:-1])
    keep[:1] = True
    codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint64), owner[keep]
    hashed, owners, mixed = [], [], np.zeros(len(codes), np.uint64)
    for size in range(1, max(SIZES) + 1):
        n = max(0, len(codes) - size + 1)
        mixed = (mixed[:n] + codes[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        if size in SIZES:
            whole = owner[:n] == owner[size - 1:]
            hashed.append((mixed >> np.uint64(40))[whole].astype(np.int64) & (BUCKETS - 1))
            owners.append(owner[:n][whole])
    return np.concatenate(hashed), np.concatenate(owners)


def _stretches(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts, null as empty, with the number of the first."""
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size > STRETCH:
            yield first, part
            first, part, size = i + 1, [], 0
    if part:
        yield first, part


@dataclass
class LanguageModel:
    """``scores[language, bucket]`` and ``priors[language]`` as natural logarithms."""

    languages: list[str]
    scores: np.ndarray
    priors: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        names, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for first, part in _stretches(texts):
            named = [i for i, t in enumerate(part) if any(map(str.isalpha, t))]
            if not named or not self.languages:
                continue
            buckets, owner = ngram_buckets([part[i] for i in named])
            buckets &= self.scores.shape[1] - 1
            total = np.stack([p + np.bincount(owner, row[buckets], len(named)) for p, row in zip(self.priors, self.scores)])
            best = total.argmax(axis=0)
            at = first + np.array(named)
            names[at] = np.array(self.languages, object)[best]
            sure[at] = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        return pd.DataFrame({"lang_pred": names, "score": sure})


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to all rows of ``labelled`` (``text``, ``lang``) whose language is known.

    Tasks send one count per language and bucket they met; only the finished
    matrix, of at most ``MATRIX`` entries, reaches the driver.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            langs, names = pd.factorize(batch["lang"])
            # Bucket -1 counts documents, for the priors.
            yield pd.DataFrame({"lang": names, "bucket": -1, "n": np.bincount(langs, minlength=len(names))})
            for first, part in _stretches(batch["text"]):
                buckets, owner = ngram_buckets(part)
                seen, n = np.unique(langs[first + owner] * BUCKETS + buckets, return_counts=True)
                yield pd.DataFrame({"lang": names[seen // BUCKETS], "bucket": seen % BUCKETS, "n": n})

    counts = (labelled.filter(F.col("lang").isNotNull()).select("text", "lang")
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    counts = counts.persist()
    languages = sorted(r.lang for r in counts.filter("bucket < 0").select("lang").collect())
    width = BUCKETS
    while width > 1 and width * len(languages) > MATRIX:
        width //= 2
    low = counts.groupBy("lang", F.when(F.col("bucket") < 0, -1).otherwise(F.col("bucket") % width).alias("bucket"))
    table = low.agg(F.sum("n").alias("n")).toPandas()
    counts.unpersist()
    seen = np.zeros((len(languages), width + 1))
    seen[np.searchsorted(np.array(languages, object), table["lang"].to_numpy(object)), table["bucket"].to_numpy(int)] = table["n"]
    grams, documents = seen[:, :-1] + 0.5, seen[:, -1]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                         np.log(documents / max(documents.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``language``: a struct of ``lang_pred`` and ``score``, its probability from 0 to 1.

    Only ``text`` is looked at, so repeated rows get equal answers.  Text that is
    null or has no letter is ``und`` with score 0, and so is all text if the model knows no language.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return docs.withColumn("language", predict("text"))

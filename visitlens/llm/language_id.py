"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the cluster; the resulting matrix of log
probabilities has a row per hash bucket and one column per language and is broadcast.
With very many languages, neighbouring buckets are counted together, which bounds its size. Scoring looks up and sums the matrix rows of a text's n-grams, many
texts at a time.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDERS = 4
BUCKET_BITS = 15
#: Labelled texts per language that training reads; of a language with more, a hashed share of this expected size.
TEXTS_PER_LANGUAGE = 5_000
#: Largest matrix that is broadcast, in entries of 4 bytes; with more than 488 languages, buckets are merged to keep to it.
MAX_MATRIX = 16_000_000
SLICE_CHARS = 400_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in name order, their log prior, and log probability per bucket and language."""

    languages: tuple[str, ...]
    prior: np.ndarray
    log_prob: np.ndarray

    @property
    def merged_bits(self) -> int:
        """How many of the last bits of a bucket's number the matrix leaves out."""
        return BUCKET_BITS - (len(self.log_prob) - 1).bit_length() + 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        low = (text or "").lower()
        if held and total + len(low) > SLICE_CHARS:
            yield first, held
            first, held, total = i, [], 0
        held.append(low)
        total += len(low)
    if held:
        yield first, held


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with one blank between words, and where each text starts."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    before = np.concatenate([[0], np.cumsum(kept)])
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return np.where(letter, codes, 32)[kept].astype(np.uint64), before[bounds]


def _buckets(symbols: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram at every symbol; past the last one of a text, one bucket more."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    place = np.arange(len(symbols))
    running = np.zeros(len(symbols), dtype=np.uint64)
    for n in range(1, ORDERS + 1):
        ahead = np.concatenate([symbols[n - 1:], np.zeros(min(n - 1, len(symbols)), dtype=np.uint64)])
        running = (running + ahead + np.uint64(n)) * _MULTIPLIER
        running ^= running >> np.uint64(29)
        bucket = ((running * _MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        yield np.where(place + n <= ends, bucket, 1 << BUCKET_BITS)


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language and bucket, the n-grams of this partition's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            total = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
            for _, texts in _slices(group["text"].tolist()):
                for bucket in _buckets(*_symbols(texts)):
                    total += np.bincount(bucket, minlength=len(total))
    for lang, total in counts.items():
        seen = np.flatnonzero(total[:-1])
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled texts; rows with a null text or language are left out.

    Of a language with more than ``texts_per_language`` texts, a share chosen by a hash
    of ``key`` is read, about that many. Any number of languages can be learned. Without any labelled text the model knows no
    language and calls every text unknown.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    texts = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).collect()}
    languages = tuple(sorted(texts))
    merged = 0
    while len(languages) << (BUCKET_BITS - merged) > MAX_MATRIX and merged < BUCKET_BITS:
        merged += 1
    # One row per language, of which there are few, so no text is shuffled.
    sizes = rows.sparkSession.createDataFrame(list(texts.items()), "lang string, texts long")
    parts = 1 << 20
    read = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("key"), F.lit(parts)) < F.lit(texts_per_language) / F.col("texts") * parts)
    bucket = F.shiftright("bucket", merged).alias("bucket")
    counts = (read.select("lang", "text").mapInPandas(_count_ngrams, "lang string, bucket long, n long")
              .groupBy("lang", bucket).agg(F.sum("n").alias("n")))
    found = np.zeros(((1 << (BUCKET_BITS - merged)) + 1, len(languages)))
    table = counts.toPandas()  # at most one row per bucket and language, bounded above
    found[table["bucket"].to_numpy(dtype=np.int64),
          np.searchsorted(np.array(languages, dtype=object), table["lang"].to_numpy(dtype=object))] = table["n"].to_numpy(dtype=float)
    smoothed = found[:-1] + 0.5
    log_prob = np.zeros(found.shape, dtype=np.float32)
    log_prob[:-1] = np.log(smoothed / smoothed.sum(axis=0))
    share = np.array([texts[x] for x in languages], dtype=float) + 1
    return LanguageModel(languages, np.log(share / share.sum()), log_prob)


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability.

    The n-grams of one place overlap, so their evidence is divided by the number of
    n-gram lengths before it is turned into a probability.
    """
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, scores
    for first, part in _slices(texts):
        symbols, bounds = _symbols(part)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        total = np.zeros((len(full), len(model.languages)))
        for bucket in _buckets(symbols, bounds):
            bucket >>= model.merged_bits
            for k in range(len(model.languages)):
                total[:, k] += np.add.reduceat(model.log_prob[bucket, k], bounds[full], dtype=float)
        total = total / ORDERS + model.prior
        best = total.argmax(axis=1)
        scores[first + full] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        for row, k in zip(full, best, strict=True):
            names[first + row] = model.languages[k]
    return names, scores


def language_of(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    A text that is null or has no letter gets ``und`` and score 0. Equal scores go to
    the language first in name order.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = classify(texts.tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    from pyspark.sql import SparkSession
    shared = SparkSession.active().sparkContext.broadcast(model)
    return predict.asNondeterministic()(F.col(text) if isinstance(text, str) else text)

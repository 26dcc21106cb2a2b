"""How quality filters overlap: what each removes, in every order in which they could run.

Each document becomes a 32-bit word with one bit per subset of the five filters, set if the
document survives that subset. Counting the set bits by position gives the survivors of all
subsets at once, and every order's figures are differences between them. The words are added
up by carry-save steps: three words make a sum word and a carry word of twice the weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from visitlens.llm.storage import stored

#: A: too short; B: repeats its words; C: shouts; D: holds markup; E: copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = b"#$%&*|"

#: For each set of failed filters, the word of the subsets that let the document through.
SURVIVED = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)],
                    dtype=np.uint32)
_COUNTS = ["documents", "good", "toxic"]
_ORDERS = list(permutations(range(len(FILTERS))))


def failed_by_content(text: str) -> int:
    """The filters A to D that a text fails, one bit each."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at blanks and the control characters 9 to 13 only
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * (len(raw) - len(raw.translate(None, UPPER_CASE))) > 10 * len(text),
             len(raw) != len(raw.translate(None, MARKUP)))
    return sum(failed << bit for bit, failed in enumerate(fails))


@F.pandas_udf(IntegerType())
def _failed(texts: pd.Series) -> pd.Series:
    return texts.map(failed_by_content).astype("int32")


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            a, b, c = words[:len(words) // 3 * 3].reshape(3, -1)
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[len(words) // 3 * 3:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), weight * 2
    return counts


def _survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per part and subset, the surviving documents of each batch: all, good and toxic ones."""
    for batch in batches:
        for part, rows in batch.groupby("part"):
            words = SURVIVED[rows["failed"].to_numpy()]
            counts = [bit_counts(words), bit_counts(words[rows["good"].to_numpy()]), bit_counts(words[rows["toxic"].to_numpy()])]
            yield pd.DataFrame({"part": part, "subset": range(SUBSETS), **dict(zip(_COUNTS, counts, strict=True))})


def _orders(survivors: pd.DataFrame) -> pd.DataFrame:
    """The figures of every filter in every order, from one part's survivors of all subsets."""
    left, good, toxic = survivors.sort_values("subset")[_COUNTS].to_numpy().T
    rows, shares = [], [0] * len(FILTERS)
    for order in _ORDERS:
        before = 0
        for step, bit in enumerate(order, 1):
            after = before | 1 << bit
            removed = left[before] - left[after]
            shares[bit] += removed
            others = SUBSETS - 1 - (1 << bit)
            rows.append(("".join(FILTERS[b] for b in order), step, left[after], removed, left[0] - left[1 << bit] - removed,
                         left[others] - left[-1], good[before] - good[after], toxic[before] - toxic[after], bit))
            before = after
    found = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost", "shapley"])
    found.insert(0, "part", survivors["part"].iloc[0])
    found["shapley"] = found["shapley"].map(dict(enumerate(shares)))
    return found.assign(mean_removed=found["shapley"] / factorial(len(FILTERS)))


def filter_interactions(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                        part: str = "lang") -> DataFrame:
    """What each of five quality filters removes at every step of all 120 orders, per value of ``part``.

    ``labels`` names good and toxic documents by ``key``, in ``quality`` and ``toxic``; a document
    without a label is neither, and one with several is what any of them says. Returns ``part``,
    ``filter_order``, ``step``, and the documents ``kept`` after it, ``removed`` by it, ``redundant``
    (its filter would remove them, but an earlier one did), ``unique_fails`` (no other filter
    removes them), ``good_lost``, ``toxic_lost``, ``shapley`` (removed by this filter, summed over all
    orders) and ``mean_removed`` (its mean per order).

    A null text is empty and a null part the empty string. Of equal texts only the one with the
    smallest key is no copy; its repeated rows aren't either, and a null key comes after all others.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                              _failed(whole).alias("failed"), F.unhex(F.sha2(whole, 256)).alias("digest")), "failed-filters")
    # Joined on key and digest, so the rows of a frequent text are spread over all tasks.
    firsts = rows.groupBy("digest").agg(F.min("key").alias("first_key")).withColumnRenamed("digest", "first_digest")
    judged = labels.groupBy(F.col(key).alias("judged_key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = (rows.join(firsts, F.col("key").eqNullSafe(F.col("first_key")) & (F.col("digest") == F.col("first_digest")), "left")
              .join(judged, F.col("key") == F.col("judged_key"), "left")
              .select("part", F.when(F.col("first_digest").isNull(), F.col("failed") + COPY).otherwise(F.col("failed")).alias("failed"),
                      *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
    survivors = (marked.mapInPandas(_survivors, "part string, subset int, documents long, good long, toxic long")
                 .groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in _COUNTS]))
    return survivors.groupBy("part").applyInPandas(
        _orders, "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long, mean_removed double")

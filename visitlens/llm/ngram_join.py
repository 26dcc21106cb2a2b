"""Similarity join of documents on their sets of word n-grams, with Bayesian pruning.

1. Texts with the same set of n-grams form one class, so copies are never compared.
2. Bands of MinHash values bring classes together that may be similar; per band value, every
   class is linked to the smallest one only. The connected parts of these links are small
   groups outside of which no similar pair is expected.
3. Inside a group, the MinHash values of two classes are compared some at a time. A pair is
   dropped as soon as the probability that its similarity reaches the threshold, given the
   matches so far, falls below a tolerance. The others are verified on the n-grams themselves.

A large group is cut into blocks and every two blocks are compared in a task of their own;
only each class's number of links and one link per connected class leave the task, never
all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.graph import connected_components
from visitlens.llm.storage import stored
from visitlens.llm.words import find_words, joined, mix, ragged, slices, window_hashes

NGRAM = 5
THRESHOLD = 0.8
#: A pair at the threshold shares no band with a probability of 5 in 100,000.
BANDS, ROWS = 25, 5
#: Hash values compared between two looks at the probability, and the probability at which a pair is dropped.
STEP, TOLERANCE = 25, 1e-6
#: Most classes and bytes of text in a block.
BLOCK_CLASSES, BLOCK_BYTES = 1000, 8_000_000

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngrams(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams and where each text's begin; a shorter text has one, of all its words."""
    words = find_words(*joined(raws))
    counts = np.diff(words.bounds)
    windows = window_hashes(words.hashes, NGRAM)
    held = np.where(counts == 0, 0, np.maximum(counts - NGRAM + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(held)])
    found = np.zeros(int(bounds[-1]), dtype=np.uint64)
    long = counts >= NGRAM
    found[ragged(bounds[:-1][long], held[long])] = windows[ragged(words.bounds[:-1][long], held[long])]
    for row in np.flatnonzero((counts > 0) & ~long):
        found[bounds[row]] = window_hashes(words.hashes[words.bounds[row]:words.bounds[row + 1]], int(counts[row]))[0]
    return found, bounds


def minhashes(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each text that has n-grams."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    values = np.empty((len(starts), len(_FACTORS)), dtype=np.uint32)
    for k, factor in enumerate(_FACTORS):
        if len(starts):
            values[:, k] = np.minimum.reduceat(found * factor, starts) >> np.uint64(32)
    return values


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per document a digest of its set of n-grams, and its band values."""
    for batch in batches:
        for first, raws in slices(batch["text"].tolist(), 1_000_000):
            found, bounds = ngrams(raws)
            values = minhashes(found, bounds).astype(np.uint64)
            bands = np.zeros((len(values), BANDS), dtype=np.uint64)
            for r in range(ROWS):
                bands = mix(bands + values[:, r::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
            rows = iter(bands.view(np.int64))
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pd.DataFrame({
                "key": batch["key"].iloc[first:first + len(raws)].array,
                "ngram_set": [hashlib.blake2b(s, digest_size=16).hexdigest() if s else None for s in sets],
                "n_bytes": [len(r) for r in raws], "bands": [next(rows) if s else [] for s in sets]})


def fewest_matches(n: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Matches among ``n`` hash values below which a pair is dropped.

    With every similarity equally likely at first, ``m`` matches leave a Beta(m + 1, n - m + 1)
    posterior; its tail above the threshold is a binomial sum.
    """
    tail = 0.0
    for m in range(n + 1):
        tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if tail >= tolerance:
            return m
    return n


def compare(group: pd.DataFrame, threshold: float = THRESHOLD) -> pd.DataFrame:
    """Links of the classes of one or two blocks: how many each has, and the smallest class it is connected to here."""
    group = group.drop_duplicates("node").reset_index(drop=True)
    found, bounds = ngrams([t.encode("utf-8", "surrogatepass") for t in group["text"]])
    sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, members = np.unique(np.concatenate(sets), return_inverse=True)
    values = minhashes(found, bounds)
    steps = [(n - STEP, n, fewest_matches(n, threshold)) for n in range(STEP, values.shape[1] + 1, STEP)]
    block, nodes = group["block"].to_numpy(), group["node"].to_numpy()
    one_block = (group["left"] == group["right"]).iloc[0]
    links, low, own = np.zeros(len(group), dtype=np.int64), np.arange(len(group)), np.zeros(len(names), dtype=bool)
    for i in range(len(group) - 1):
        others = np.arange(i + 1, len(group))
        if not one_block:
            others = others[block[others] != block[i]]
        matches = np.zeros(len(others), dtype=np.int64)
        for begin, end, fewest in steps:
            matches += (values[others, begin:end] == values[i, begin:end]).sum(axis=1)
            others, matches = others[matches >= fewest], matches[matches >= fewest]
        if not len(others):
            continue
        own[members[starts[i]:starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(own[members[ragged(starts[others], sizes[others])]],
                                 np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        own[members[starts[i]:starts[i] + sizes[i]]] = False
        linked = others[shared >= threshold * (sizes[i] + sizes[others] - shared) - 1e-9]
        links[i] += len(linked)
        links[linked] += 1
        joined_now = np.isin(low, low[np.append(linked, i)])
        low[joined_now] = low[joined_now].min()
    smallest = pd.Series(nodes).groupby(low).transform("min").to_numpy()
    return pd.DataFrame({"node": nodes, "links": links, "low": smallest})[links > 0]


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Near copies: documents whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more.

    Returns one row per document: the key, ``text_id`` (smallest key with the same set of
    n-grams), ``n_links`` (other sets within the threshold), ``class_id`` (smallest key of all
    documents connected by links) and ``kept`` (whether it is that one). A null text and one
    without words is similar to nothing. Keys identify documents; repeated rows are copies.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    sketches = stored(rows.mapInPandas(_sketch, f"key {kind}, ngram_set string, n_bytes long, bands array<long>"), "sketches")
    firsts = sketches.where("ngram_set is not null").groupBy("ngram_set").agg(F.min("key").alias("node"))
    classes = stored(sketches.join(firsts, "ngram_set").where("key = node").dropDuplicates(["node"])
                     .select("ngram_set", "node", "n_bytes", "bands"), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(banded.join(lowest, "band").where("node != low").select(
        F.col("node").alias("a"), F.col("low").alias("b")))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    sized = groups.join(classes.select("node", "n_bytes"), "node")
    blocks = sized.groupBy("root").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES),
                                                  F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("long").alias("blocks"))
    dealt = (groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("root", "node", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))

    def links_of(group: pd.DataFrame) -> pd.DataFrame:
        return compare(group)

    compared = stored(rows.join(dealt, F.col("key") == F.col("node")).drop("key").groupBy("root", "left", "right").applyInPandas(
        links_of, f"node {kind}, links long, low {kind}"), "links")
    connected = connected_components(compared.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("n_links"))
    named = (classes.select("ngram_set", "node").join(links, "node", "left").join(connected, "node", "left")
             .select("ngram_set", F.col("node").alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                     F.coalesce("root", "node").alias("class_id")))
    return (sketches.select("key", "ngram_set").join(named, "ngram_set", "left")
            .select(F.col("key").alias(key), F.coalesce("text_id", "key").alias("text_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("class_id", "key").alias("class_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("class_id"))))

"""Near copies by 64-bit similarity fingerprints, found through the Golay code.

A fingerprint is cut into three segments. Two fingerprints that differ in at most 4 bits have two
segments with at most 2 differing bits together. Each segment is decoded to the codewords of the
perfect (23, 12) Golay code within distance 4: one, or the nearest and five more. A key names two
segments and a codeword for each, of which one is the nearest of its segment:

- with both differing bits in one segment, the other is equal and has the same nearest codeword,
  and the two versions of the first have a codeword in common;
- with one differing bit in each, the nearest codeword of either version is near the other too.

So every similar pair has a key in common. Fingerprints of one key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from visitlens.llm.graph import connected_components
from visitlens.llm.storage import stored

SHINGLE = 4
HASH_SEED = 42
#: Most differing bits of two linked fingerprints.
MAX_BITS = 4
#: Shingles hashed at once.
SHINGLES = 500_000

#: First bit and width of the three segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code.
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11

#: Rows of one key taken over from batch to batch, so that members of a large family meet.
CARRIED = 100
#: Largest blocks of fingerprints compared with each other in one task.
BLOCK, WIDE_BLOCK = 4096, 65_536


def fingerprint(text: str | None) -> int:
    """Bit by bit, whether more than half of the hashes of the text's four-word shingles have the bit set."""
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not words:
        return 0
    blanks = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1])[:max(1, len(blanks) + 2 - SHINGLE)]
    ends = np.append(blanks, len(words))[-len(starts):]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES):
        shingles = map(words.__getitem__, map(slice, starts[i:i + SHINGLES].tolist(), ends[i:i + SHINGLES].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts), bitorder="little").tobytes(), "little", signed=True)


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.fromiter(map(fingerprint, texts), dtype=np.int64, count=len(texts)))


def remainders(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator; 0 for codewords only."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - CHECK_BITS)), words)
    return words


def _differences() -> np.ndarray:
    """For each remainder, the bits that lead to the codewords within distance 4: the nearest first, then five or none (-1)."""
    found = np.full((1 << CHECK_BITS, 6), -1, dtype=np.int64)
    used = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_BITS), weight)])
        for pattern, rest in zip(patterns, remainders(patterns), strict=True):
            found[rest, used[rest]] = pattern
            used[rest] += 1
    return found


DIFFERENCES = _differences()


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """The indices of each segment's codewords within distance 4, the nearest first; -1 where there are none."""
    difference = DIFFERENCES[remainders(segments)]
    return np.where(difference < 0, -1, (segments[:, None] ^ difference) >> CHECK_BITS)


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys, each with the place of its fingerprint."""
    bits = fingerprints.view(np.uint64)
    near = [near_codewords(((bits >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)) for first, width in SEGMENTS]
    places, found = [], []
    for number, (a, b) in enumerate(combinations(near, 2)):
        for i, j in [(0, j) for j in range(6)] + [(i, 0) for i in range(1, 6)]:
            has = np.flatnonzero((a[:, i] >= 0) & (b[:, j] >= 0))
            places.append(has)
            found.append(((number << 12 | a[has, i]) << 12) | b[has, j])
    return np.concatenate(found), np.concatenate(places)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        found, places = keys(fingerprints)
        yield pd.DataFrame({"key": found.astype(np.int32), "fingerprint": fingerprints[places]})


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


class Parts:
    """Connected parts of numbered things, merged by arrays of links."""

    def __init__(self, n: int) -> None:
        self.low = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Join these pairs; returns the places of links that were new to the parts before."""
        new = np.flatnonzero(self.low[a] != self.low[b])
        a, b = a[new], b[new]
        while len(a):
            high, low = np.maximum(self.low[a], self.low[b]), np.minimum(self.low[a], self.low[b])
            np.minimum.at(self.low, high, low)
            while (self.low[self.low] != self.low).any():
                self.low = self.low[self.low]
            apart = self.low[a] != self.low[b]
            a, b = a[apart], b[apart]
        return new


def _compare_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each key of the sorted rows, and the rows of keys that may go on in another batch.

    A row with a ``key`` is such an open one, one without is a link.
    """
    held = None
    for batch in batches:
        key, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
        outer = (key == key[0]) | (key == key[-1])
        yield pd.DataFrame({"key": pd.array(key[outer], dtype="Int32"), "a": prints[outer], "b": prints[outer]})
        if held is not None and held[0][0] == key[0]:
            key, prints = np.concatenate([held[0], key]), np.concatenate([held[1], prints])
        parts, step, at = Parts(len(key)), 1, np.arange(len(key) - 1)
        while len(at):
            at = at[key[at] == key[np.minimum(at + step, len(key) - 1)]]
            at = at[at + step < len(key)]
            apart = at[parts.low[at] != parts.low[at + step]]
            linked = apart[differing_bits(prints[apart], prints[apart + step]) <= MAX_BITS]
            linked = linked[parts.link(linked, linked + step)]
            if len(linked):
                yield pd.DataFrame({"key": pd.array([None] * len(linked), dtype="Int32"), "a": prints[linked], "b": prints[linked + step]})
            step += 1
        last = np.flatnonzero(key == key[-1])[-CARRIED:]
        held = key[last], prints[last]


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between a block of fingerprints outside of their key's main part and a block of all of them."""
    few, all_rows = rows[rows["few"]], rows[~rows["few"]]
    a, b = few["fingerprint"].to_numpy(), all_rows["fingerprint"].to_numpy()
    _, root = np.unique(np.concatenate([few["root"], all_rows["root"]]), return_inverse=True)
    root_a, root_b = root[:len(a)], root[len(a):]
    parts, found = Parts(int(root.max()) + 1), []
    for i in range(len(a)):
        near = np.flatnonzero(differing_bits(np.full(len(b), a[i]), b) <= MAX_BITS)
        new = near[parts.link(np.full(len(near), root_a[i]), root_b[near])]
        found.append(pd.DataFrame({"a": np.full(len(new), a[i]), "b": b[new]}))
    return pd.concat(found) if found else pd.DataFrame({"a": a, "b": a})


def similar_fingerprints(prints: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every fingerprint that another one is linked to, for distinct values in ``fingerprint``.

    Keys are dealt by ranges, so a frequent one is spread over several tasks. Every batch of rows is
    compared at once, and links already implied by others are left out. Keys that begin or end with a
    batch may go on elsewhere: of those, only fingerprints outside of the key's largest connected
    part are compared again, with all others of the key.
    """
    keyed = stored(prints.select("fingerprint").mapInPandas(_keyed, "key int, fingerprint long"), "fingerprint-keys")
    found = stored(keyed.repartitionByRange("key", "fingerprint").sortWithinPartitions("key")
                   .mapInPandas(_compare_keys, "key int, a long, b long"), "fingerprint-links")
    parts = connected_components(found.where("key is null").select("a", "b"))
    opened = (found.where("key is not null").select("key", F.col("a").alias("fingerprint"))
              .join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    opened = stored(opened, "open-keys")
    sizes = opened.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("n").alias("rows"), F.max(F.struct("n", "root")).alias("main")).where("parts > 1").select(
        "key", F.col("main.root").alias("main"), F.ceil((F.col("rows") - F.col("main.n")) / BLOCK).alias("few_blocks"),
        F.ceil(F.col("rows") / WIDE_BLOCK).alias("all_blocks"))
    rest = opened.join(sizes, "key")
    spread = F.xxhash64("fingerprint")

    def dealt(rows: DataFrame, few: bool) -> DataFrame:
        """Each row in its block of one kind, once for every block of the other kind."""
        own, other = ("few_blocks", "all_blocks") if few else ("all_blocks", "few_blocks")
        rows = rows.withColumn("own", F.pmod(spread, F.col(own))).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        few_block, all_block = ("own", "other") if few else ("other", "own")
        return rows.select("key", F.col(few_block).alias("few_block"), F.col(all_block).alias("all_block"), "fingerprint", "root",
                           F.lit(few).alias("few"))

    links = (dealt(rest.where("root != main"), True).unionByName(dealt(rest, False)).groupBy("key", "few_block", "all_block")
             .applyInPandas(_compare_blocks, "a long, b long"))
    return connected_components(parts.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links))


def fingerprint_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of every document, and the smallest key of all documents that links lead to.

    Documents are linked if their fingerprints differ in at most 4 of 64 bits. Shingles are four
    words with A to Z in lower case; a shorter text is one shingle, and a null text or one without
    words has the fingerprint 0, linked like any other. Returns ``key``, ``fingerprint`` (16 hex digits),
    ``component_id`` and ``component_size`` (documents in it). Repeated rows are documents of their
    own; a null key is never the smallest unless all of a component's keys are null.
    """
    rows = stored(docs.select(F.col(key).alias("key"), _fingerprints(F.col(text)).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    parts = similar_fingerprints(prints).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(parts, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    whole = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("component_size"))
    named = stored(rooted.join(whole, "root").select("fingerprint", "n", "component_id", "component_size"), "named-fingerprints")
    # At most 1,000 fingerprints can each hold more than a thousandth of all rows.
    total = max(1, rows.count())
    frequent = F.broadcast(named.where(F.col("n") > total / 1000).drop("n"))
    found = rows.join(frequent, "fingerprint").unionByName(
        rows.join(frequent.select("fingerprint"), "fingerprint", "left_anti").join(named.drop("n"), "fingerprint"))
    return found.select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id", "component_size")

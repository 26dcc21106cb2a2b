"""Token ids in Simple-8b words: the text's ids packed 1 to 60 at a time into 64-bit words.

The top four bits of a word select how many ids it holds and how wide each is; the first
id lies in the lowest bits. An id of 60 bits or more is written as an escape: selector 0
with the id's position in the text's list of full ids beside the words. Every ``BLOCK`` ids a new word
begins, and the positions of those words are kept, so any block can be decoded alone.

Rows lie in Parquet files in ascending key order: one row per text with its words, its
block positions and its place among the ids of its part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlens.llm.words import WordTable, find_words, joined, kind_changes, ragged, slices

BLOCK = 1024
#: Ids per word and bits per id, by selector.
SELECTORS = ((1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
             (3, 20), (2, 30), (1, 60))
ESCAPE = 0
_COUNTS = np.array([c for c, _ in SELECTORS], dtype=np.int64)

FILE_SCHEMA = "part int, key {key}, start_in_part long, n_tokens long, words binary, blocks array<int>, escapes binary"


def pack(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each word's first id, and the escaped ids.

    ``bounds`` are places at which a new word begins, the first 0 and the last the number of ids.
    """
    ids = ids.astype(np.uint64, copy=False)
    n = len(ids)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    selector = np.full(n, len(SELECTORS) - 1, dtype=np.int64)
    largest = int(ids.max()) if n else 0
    if largest >= 1 << 60:
        selector[ids >= np.uint64(1 << 60)] = ESCAPE
    for s in range(len(SELECTORS) - 2, 0, -1):
        count, bits = SELECTORS[s]
        if largest < 1 << bits:
            selector[room >= count] = s
            continue
        small = np.concatenate([[0], np.cumsum(ids < np.uint64(1 << bits))])
        fits = np.flatnonzero(small[count:] - small[:-count] == count) if n >= count else np.empty(0, dtype=np.int64)
        if not len(fits):
            break  # more and smaller ids can't fit anywhere either
        selector[fits[room[fits] >= count]] = s
    steps = (np.arange(n) + _COUNTS[selector]).tolist()
    first, at = [], 0
    while at < n:
        first.append(at)
        at = steps[at]
    starts = np.array(first, dtype=np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        count, bits = SELECTORS[s]
        of = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[of] = np.arange(len(of), dtype=np.uint64)
            continue
        for k in range(count):
            words[of] |= ids[starts[of] + k] << np.uint64(k * bits)
    return words, starts, ids[starts[chosen == ESCAPE]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of these words, in order; ``escapes`` are the full ids that they stand for."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selector])
    ids = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(selector):
        count, bits = SELECTORS[s]
        of = np.flatnonzero(selector == s)
        if s == ESCAPE:
            ids[ends[of] - 1] = escapes[words[of].astype(np.int64)]
            continue
        for k in range(count):
            ids[ends[of] - count + k] = (words[of] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids


def _splits_kinds(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer always parts letters, digits and punctuation, so that they don't affect each other."""
    marks = [chr(b) for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'|"]
    letters, digits = ["a", "Z", "é", "ж"], ["0", "7"]
    pairs = [(a, b) for one, other in ((letters, digits), (letters, marks), (digits, marks)) for a in one for b in other]
    split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
    return all(len(split(text)) == 2 for a, b in pairs for text in (a + b, b + a))


@lru_cache(maxsize=2)
def _table(tokenizer_file: str) -> tuple[WordTable, bool]:
    """Ids of the words seen so far, and whether letters, digits and punctuation are words of their own.

    The tokenizer drops white space, so words don't affect each other.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return WordTable(encode), _splits_kinds(tokenizer)


def tokenize(texts: list[str | None], tokenizer_file: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's row, all ids, and where each text's ids start."""
    table, splits_kinds = _table(tokenizer_file)
    for first, raws in slices(texts):
        data, bounds = joined(raws)
        words = find_words(data, bounds, cuts=kind_changes(data) if splits_kinds else None)
        rows = table.find(data, words)
        before = np.concatenate([[0], np.cumsum(table.lengths(rows))])[words.bounds] + np.arange(len(raws) + 1)
        ids = np.full(int(before[-1]), end_id, dtype=np.uint64)
        ids[ragged(before[:-1], np.diff(before) - 1)] = table.gather(rows)
        yield first, ids, before


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every whole text, end it with ``end_id``, and write the ids in ascending key order.

    A null text counts as empty: its only id is ``end_id``. A null key comes first. Rows of
    equal keys follow each other in the order of their texts. The tokenizer must drop white
    space, as word-end vocabularies do.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, bounds in tokenize(batch["text"].tolist(), tokenizer_file, end_id):
                lengths = np.diff(bounds)
                words, starts, escapes = pack(ids, np.append(_block_starts(bounds), bounds[-1]))
                cut = np.searchsorted(starts, bounds)
                at = np.flatnonzero(words >> np.uint64(60) == ESCAPE)
                escaped = np.searchsorted(at, cut)
                words[at] -= np.repeat(escaped[:-1], np.diff(escaped)).astype(np.uint64)
                yield pd.DataFrame({
                    "part": part, "key": batch["key"].iloc[first:first + len(lengths)].array,
                    "start_in_part": start + bounds[:-1], "n_tokens": lengths,
                    "words": [words[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)],
                    "blocks": [np.searchsorted(starts[a:b], np.arange(s, e, BLOCK)) for a, b, s, e in
                               zip(cut[:-1], cut[1:], bounds[:-1], bounds[1:], strict=True)],
                    "escapes": [escapes[a:b].tobytes() for a, b in zip(escaped[:-1], escaped[1:], strict=True)],
                })
                start += int(bounds[-1])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInPandas(encode, FILE_SCHEMA.format(key=rows.schema["key"].dataType.simpleString()))
     .write.parquet(path))


def _block_starts(bounds: np.ndarray) -> np.ndarray:
    """Every ``BLOCK``-th place of each text."""
    blocks = -(-np.diff(bounds) // BLOCK)
    return ragged(np.zeros(len(blocks), dtype=np.int64), blocks) * BLOCK + np.repeat(bounds[:-1], blocks)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows, each with ``start``: the number of ids of all texts before it."""
    rows = spark.read.parquet(path)
    # One row per written part, a few thousand at most, so the running total is small enough for every task.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def ids_of(words: bytes, escapes: bytes) -> np.ndarray:
    """Decode one stored row."""
    return unpack(np.frombuffer(words, dtype=np.uint64), np.frombuffer(escapes, dtype=np.uint64))


def block_ids(words: bytes, blocks: Sequence[int], escapes: bytes, block: int) -> np.ndarray:
    """Decode one block of a stored row: its ids from place ``block * BLOCK`` on, ``BLOCK`` at most."""
    end = blocks[block + 1] if block + 1 < len(blocks) else len(words) // 8
    return unpack(np.frombuffer(words, dtype=np.uint64)[blocks[block]:end], np.frombuffer(escapes, dtype=np.uint64))


def token_digests(stored: DataFrame) -> DataFrame:
    """Decode every stored row; return its key, start, number of ids, and their CRC-32 as 32-bit little-endian integers."""
    def digest(words: pd.Series, escapes: pd.Series) -> pd.DataFrame:
        found = [ids_of(w, e).astype("<u4") for w, e in zip(words, escapes, strict=True)]
        return pd.DataFrame({"n": [len(x) for x in found], "crc": [zlib.crc32(x.tobytes()) for x in found]})

    read = F.pandas_udf(digest, "n long, crc long")
    return stored.select("key", "start", read("words", "escapes").alias("ids")).select(
        "key", "start", F.col("ids.n").alias("n_tokens"), F.col("ids.crc").alias("ids_crc32"))

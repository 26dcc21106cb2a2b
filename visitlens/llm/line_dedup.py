"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent. Two sets can only be similar
if their rarest few words, the prefixes, have one in common; the length of both sets, the
place of the common word and a summary of the words, 64 bits and then 256, rule out most of
those pairs too, and none that is similar. What is left is compared word by word.

Lines of equal words are one set. The prefix words of all sets are dealt by word, packed, and
each word's sets are compared where they meet. In a family of variants of one line, nearly
every member matches one of the earliest sets that share a prefix word with it, so a set stops
looking there after a few possible matches. Only sets that stopped early and matched none of
those are then joined with all others. That keeps the number of compared texts near the number of lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.naming import unused_name
from visitlens.llm.storage import private_folder, stored
from visitlens.llm.words import find_words, joined, mix, ragged, slices

THRESHOLD = 0.8
#: Groups of words whose frequency is counted together, and the blocks in which they are added up.
WORD_GROUP_BITS, COUNT_BLOCKS = 18, 64
#: Lines whose ids are sent to every task to pick their texts, about 100 bytes each; beyond, all texts are shuffled.
MAX_SENT_IDS = 500_000
#: Possible matches after which a set stops looking among the others that share a word.
FIRST_MATCHES = 4
#: Prefix words that meet in one group, about, and those that a task packs at once.
GROUP_WORDS, PACKED_WORDS = 500_000, 1_000_000
#: Longs with the parity of 64 kinds of words each; a power of two.
SUMMARIES = 4
_SPACE = r"[\x20\x09-\x0D]+"
_GROUP_SHIFT = np.uint64(64 - WORD_GROUP_BITS)
_ENTRY = np.dtype([("word", "<u4"), ("set_no", "<i8"), ("n", "<i4"), ("place", "<i4"), ("summary", "<u8")])


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, _SPACE), "")


def word_ranks(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each group of words a number from 0 (rare) to 126, three per doubling of its frequency in all texts; and the number of words.

    Any order of words gives the same matches; this one makes few sets share a prefix word.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << WORD_GROUP_BITS, dtype=np.int64)
        for batch in batches:
            for _, raws in slices(batch["text"].tolist()):
                groups = find_words(*joined(raws)).hashes >> _GROUP_SHIFT
                counts += np.bincount(groups.astype(np.int64), minlength=len(counts))
        yield pd.DataFrame({"block": np.arange(COUNT_BLOCKS), "counts": [c.tobytes() for c in counts.reshape(COUNT_BLOCKS, -1)]})

    def rank(block: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype=np.int64) for c in block["counts"])
        ranks = np.minimum(3 * np.log2(np.maximum(total, 1)), 126).astype(np.uint8)
        return pd.DataFrame({"block": block["block"].iloc[:1], "ranks": [ranks.tobytes()], "words": [int(total.sum())]})

    blocks = (docs.select("text").mapInPandas(count, "block int, counts binary").groupBy("block")
              .applyInPandas(rank, "block int, ranks binary, words long").collect())  # COUNT_BLOCKS rows
    ranks = b"".join(bytes(b["ranks"]) for b in sorted(blocks, key=lambda b: b["block"])) or bytes(1 << WORD_GROUP_BITS)
    return np.frombuffer(ranks, dtype=np.uint8), sum(b["words"] for b in blocks)


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _prefix_sizes(n: np.ndarray, threshold: float) -> np.ndarray:
    return n - np.ceil(n * threshold - 1e-9).astype(np.int64) + 1


def _sets_of(raws: list[bytes], ranks: np.ndarray, threshold: float) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The text of each line with words, and the columns that describe its set."""
    data, bounds = joined(raws)
    words = find_words(data, bounds)
    breaks = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(breaks, words.starts)
    # Words as numbers that sort by frequency: seven bits of rank, then 57 of the word's hash.
    number = (ranks[words.hashes >> _GROUP_SHIFT].astype(np.uint64) << np.uint64(57)) | (words.hashes & np.uint64((1 << 57) - 1))
    bits = max(len(breaks).bit_length(), 1)
    order = np.argsort((line.astype(np.uint64) << np.uint64(64 - bits)) | (number >> np.uint64(bits)))
    number, line = number[order], line[order]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (number[1:] != number[:-1]) | (line[1:] != line[:-1])
    number, line = number[new], line[new]
    heads = np.flatnonzero(np.diff(line, prepend=-1))
    line, n = line[heads], np.diff(heads, append=len(line))
    mixed = mix(number)
    prefix = _prefix_sizes(n, threshold)
    # Half as many bits find common words too; chance matches fail the checks that follow.
    rarest = (mixed[ragged(heads, prefix)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    text = np.searchsorted(bounds, breaks[line], side="right") - 1
    kind, part = np.uint64(1) << (number & np.uint64(63)), (number >> np.uint64(6)) & np.uint64(SUMMARIES - 1)
    summaries = np.stack([np.bitwise_xor.reduceat(np.where(part == i, kind, 0), heads) for i in range(SUMMARIES)], axis=1)
    return text, {
        "line_no": pa.array((line - np.searchsorted(breaks, bounds)[text]).astype(np.int32)),
        "set_hash": pa.array(np.add.reduceat(mixed, heads).view(np.int64)),
        "set_check": pa.array((np.add.reduceat(mix(~number), heads) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
        "n": pa.array(n.astype(np.int32)),
        "summary": pa.array(np.bitwise_xor.reduce(summaries, axis=1).view(np.int64)),
        "summaries": pa.ListArray.from_arrays(np.arange(0, SUMMARIES * len(n) + 1, SUMMARIES, dtype=np.int32), summaries.view(np.int64).ravel()),
        "prefix": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32), rarest)}


def _word_sets(docs: DataFrame, ranks: np.ndarray, threshold: float) -> DataFrame:
    """Each line with words: two hashes and the size of its set, summaries with the parity of kinds of words, and its prefix."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raws in slices(batch["text"].to_pylist()):
                if any(raw.strip(b" \t\n\v\f\r") for raw in raws):
                    text, columns = _sets_of(raws, ranks, threshold)
                    yield pa.RecordBatch.from_pydict({"key": batch["key"].take(pa.array(text + first)), **columns})

    fields = (f"key {docs.schema['key'].dataType.simpleString()}, line_no int, set_hash long, set_check int, n int, summary long, "
              "summaries array<long>, prefix array<int>")
    return docs.mapInArrow(build, fields).select(
        F.struct("key", "line_no").alias("at"), "set_hash", "set_check", "n", "summary", "summaries", "prefix")


def _first_pairs(sets: DataFrame, groups: int, threshold: float) -> DataFrame:
    """For each prefix word of a set the first earlier sets with that word that no filter rules out.

    ``more`` says that the set stopped looking there before it came to itself.
    """
    def pack(held: list[np.ndarray]) -> pd.DataFrame:
        entries = np.concatenate(held)
        group = (entries["word"].astype(np.uint64) * np.uint64(groups)) >> np.uint64(32)
        order = np.argsort(group, kind="stable")
        entries, group = entries[order], group[order].astype(np.int64)
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        # First bytes first, then all second ones: most of them repeat, which shuffle files compress well.
        packed = [part.view(np.uint8).reshape(len(part), -1).T.tobytes() for part in np.split(entries, heads[1:])]
        return pd.DataFrame({"group": group[heads], "entries": packed})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            prefix = batch["prefix"]
            lengths = np.diff(prefix.offsets.to_numpy()).astype(np.int64)
            entries = np.empty(int(lengths.sum()), dtype=_ENTRY)
            entries["word"] = prefix.flatten().to_numpy().view(np.uint32)
            entries["place"] = ragged(np.zeros_like(lengths), lengths)
            for name in ("set_no", "n", "summary"):
                entries[name] = np.repeat(batch[name].to_numpy().astype(_ENTRY[name]), lengths)
            held.append(entries)
            size += len(entries)
            if size >= PACKED_WORDS:
                yield pa.RecordBatch.from_pandas(pack(held), preserve_index=False)
                held, size = [], 0
        if size:
            yield pa.RecordBatch.from_pandas(pack(held), preserve_index=False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(e, dtype=np.uint8).reshape(_ENTRY.itemsize, -1).T for e in group["entries"]]
        return _compared(np.ascontiguousarray(np.concatenate(parts)).view(_ENTRY).ravel(), threshold)

    return (sets.select("set_no", "n", "summary", "prefix").mapInArrow(deal, "group long, entries binary")
            .repartition(groups, "group").groupBy("group").applyInPandas(compare, "set_no long, other_no long, more boolean"))


def _compared(entries: np.ndarray, threshold: float) -> pd.DataFrame:
    """Compare each entry with the earlier ones of its word, the earliest first, all words at once."""
    entries = entries[np.lexsort((entries["set_no"], entries["word"]))]
    number, n, place, summary = (np.ascontiguousarray(entries[name]) for name in ("set_no", "n", "place", "summary"))
    heads = np.flatnonzero(np.diff(entries["word"].astype(np.int64), prepend=-1))
    start = np.repeat(heads, np.diff(heads, append=len(entries)))
    before = np.arange(len(entries)) - start
    matches = np.zeros(len(entries), dtype=np.int8)
    active, found, k = np.flatnonzero(before), [], 0
    while len(active):
        other = start[active] + k
        both = n[active] + n[other]
        needed = np.ceil(both * (threshold / (1 + threshold)) - 1e-9)
        hit = np.flatnonzero(np.bitwise_count(summary[active] ^ summary[other]) <= both - 2 * needed)
        mine, others, needed = active[hit], other[hit], needed[hit]
        fits = ((np.minimum(n[mine], n[others]) >= np.maximum(n[mine], n[others]) * threshold - 1e-9)
                & (np.minimum(n[mine] - place[mine], n[others] - place[others]) >= needed))
        mine, others = mine[fits], others[fits]
        k += 1
        matches[mine] += 1
        found.append((number[mine], number[others], (matches[mine] == FIRST_MATCHES) & (before[mine] > k)))
        active = active[(before[active] > k) & (matches[active] < FIRST_MATCHES)]
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("set_no", "other_no", "more"), columns, strict=True))).drop_duplicates()


def _entries(sets: DataFrame) -> DataFrame:
    return sets.select("set_no", "n", "summary", F.posexplode("prefix").alias("place", "word"))


def _needed(threshold: float) -> Column:
    """The least number of common words of two similar sets ``a`` and ``b``."""
    return F.ceil((F.col("a.n") + F.col("b.n")) * (threshold / (1 + threshold)) - 1e-9)


def _all_pairs(later: DataFrame, earlier: DataFrame, threshold: float) -> DataFrame:
    """Pairs that share a prefix word and that no filter rules out."""
    a, b = _entries(later).alias("a"), _entries(earlier).alias("b")
    needed = _needed(threshold)
    reachable = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    different = F.bit_count(F.col("a.summary").bitwiseXOR(F.col("b.summary")))
    return (a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("b.set_no") < F.col("a.set_no"))
                   & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * threshold - 1e-9)
                   & (reachable >= needed) & (different <= F.col("a.n") + F.col("b.n") - 2 * needed))
            .select(F.col("a.set_no").alias("set_no"), F.col("b.set_no").alias("other_no")))


def _verified(found: DataFrame, sets: DataFrame, docs: DataFrame, threshold: float, folder: str) -> DataFrame:
    """The ``at`` of sets that are similar enough to the other of their pair, by the words in the texts."""
    sides = sets.select("set_no", "at", "n", "summaries")
    different = sum(F.bit_count(F.col("a.summaries")[i].bitwiseXOR(F.col("b.summaries")[i])) for i in range(SUMMARIES))
    pairs = stored(found.select("set_no", "other_no").distinct().join(sides.alias("a"), "set_no")
                   .join(sides.alias("b"), F.col("other_no") == F.col("b.set_no"))
                   .where(different <= F.col("a.n") + F.col("b.n") - 2 * _needed(threshold))
                   .select(F.col("a.at").alias("at"), F.col("b.at").alias("other")), "line-pairs", folder)
    paired = stored(pairs.select(F.explode(F.array("at", "other")).alias("place")).distinct(), "paired-lines", folder)
    sent = F.broadcast(paired) if paired.count() <= MAX_SENT_IDS else paired
    texts = stored(_lines(docs).select(F.struct("key", "line_no").alias("place"), "line").join(sent, "place", "left_semi"),
                   "paired-texts", folder)
    both = (pairs.join(texts, F.col("at") == F.col("place")).select("at", "other", F.col("line").alias("mine"))
            .join(texts, F.col("other") == F.col("place")))
    mine, others = _words(F.col("mine")), _words(F.col("line"))
    shared, every = F.size(F.array_intersect(mine, others)), F.size(F.array_union(mine, others))
    return stored(both.where(shared >= every * threshold - 1e-9).select("at").distinct(), "matched-lines", folder)


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``key`` and ``line_no`` of every line whose words match those of an earlier one, in order of key and line."""
    with private_folder(docs.sparkSession, "line-dedup") as folder:
        ranks, words = word_ranks(docs)
        lines = stored(_word_sets(docs, ranks, threshold), "line-sets", folder)
        first = F.min(F.struct("at", "n", "summary", "summaries", "prefix")).alias("first")
        # Sorted and numbered, so that a number tells which of two sets comes first.
        sets = stored(lines.groupBy("set_hash", "set_check").agg(first).select("set_hash", "set_check", "first.*").orderBy("at")
                      .withColumn("set_no", F.monotonically_increasing_id()), "distinct-sets", folder)
        groups = 1 + int(words * (1 - threshold)) // GROUP_WORDS
        found = stored(_first_pairs(sets, groups, threshold), "first-pairs", folder)
        matched = _verified(found, sets, docs, threshold, folder)
        stopped = found.where("more").select("set_no").distinct()
        open_sets = stored(sets.join(stopped, "set_no", "left_semi").join(matched, "at", "left_anti"), "open-sets", folder)
        if not open_sets.isEmpty():
            matched = matched.unionByName(_verified(_all_pairs(open_sets, sets, threshold), sets, docs, threshold, folder))
        decided = sets.join(matched.withColumn("matched", F.lit(True)), "at", "left").select(
            "set_hash", "set_check", F.col("at").alias("first_at"), F.coalesce("matched", F.lit(False)).alias("matched"))
        return stored(lines.select("at", "set_hash", "set_check").join(decided, ["set_hash", "set_check"])
                      .where("matched or at != first_at").select("at.key", "at.line_no"), "repeated-lines")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with each line removed that nearly repeats an earlier one, and ``n_removed``, the number of those.

    A line goes if the Jaccard similarity of its set of words and that of any earlier line,
    removed or not, reaches ``threshold``. Lines without words stay, null texts stay null.
    Keys identify documents: repeated rows stay alike. A column that is named ``n_removed``
    already is replaced.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    removed = repeated_lines(rows, threshold).groupBy("key").agg(F.collect_set("line_no").alias("gone"))
    found = unused_name(docs, "removed_lines")
    removed = removed.select(F.struct("key", "gone").alias(found))
    gone = F.coalesce(F.col(found)["gone"], F.array().cast("array<int>"))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    return (docs.join(removed, F.col(key).eqNullSafe(F.col(found)["key"]), "left")
            .withColumn(text, F.when(F.size(gone) > 0, kept).otherwise(F.col(text)))
            .withColumn("n_removed", F.size(gone)).drop(found))

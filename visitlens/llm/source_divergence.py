"""How far the word use of a language's sources lies apart, and which terms set a source apart.

A source's term counts are the leaves of a segment tree over the term ids. Subtrees with equal
counts are one shared node, in all sources alike, and most of a source's rare terms are absent,
so few nodes are left. Two trees are compared by walking down both at once: a pair of nodes met
in several places is followed once, with the number of places, and so every pair of counts is
priced once.

The ids of a language are cut into blocks, each the task of one subtree; the blocks' sums add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

#: A term counts in a language if at least so many of its documents hold it.
LEAST_DOCUMENTS = 3
#: Characteristic terms reported per source.
TOP_TERMS = 200
#: Smoothed shares are whole numbers of this unit.
UNIT = 1_000_000_000
#: About how many counts above zero a block holds.
BLOCK_COUNTS = 200_000
#: Distinct terms that a task gathers before it passes its counts on.
HELD_TERMS = 500_000
#: Node pairs followed at once.
PAIRS = 2_000_000
#: Leaf that fills a tree up to a power of two; no term.
NO_TERM = -1

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, source and term: occurrences, and documents with the term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def gathered() -> Iterator[pd.DataFrame]:
        for (lang, source), found in counts.items():
            held = documents[lang, source]
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode("utf-8", "surrogatepass") for t in found],
                                "n": list(found.values()), "documents": [held[t] for t in found]})
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            if terms := text.encode("utf-8", "surrogatepass").translate(_LETTERS).split():
                counts[lang, source].update(terms)
                documents[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from gathered()
    yield from gathered()


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares ``1 + floor(UNIT * (count + 1) / (total + terms))``, by long division to stay within 64 bits."""
    quotient, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):  # UNIT is 1000 cubed
        quotient, rest = quotient * 1000 + rest * 1000 // (total + terms), rest * 1000 % (total + terms)
    return quotient + 1


def price(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) * (own - other) // other


class SharedTrees:
    """The segment trees of several rows of counts, with one node for all equal subtrees."""

    def __init__(self, counts: np.ndarray) -> None:
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        filled = np.full((len(counts), width), NO_TERM, dtype=np.int64)
        filled[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(filled, return_inverse=True)
        nodes = nodes.reshape(filled.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # left and right node of every node, from the leaves up
        while nodes.shape[1] > 1:
            n = int(nodes.max()) + 1
            pairs, parents = np.unique(nodes[:, ::2] * n + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // n, pairs % n))
            nodes = parents.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def leaf_pairs(self, row: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct pairs of counts of ``row`` and each of ``others``: place in ``others``, both counts, number of terms."""
        place, a, b = np.arange(len(others)), np.full(len(others), self.roots[row]), self.roots[others]
        times = np.ones(len(others), dtype=np.int64)
        for left, right in reversed(self.levels):
            place, times = np.tile(place, 2), np.tile(times, 2)
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            order = np.lexsort((b, a, place))
            place, a, b, times = place[order], a[order], b[order], times[order]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)]))
            place, a, b, times = place[first], a[first], b[first], np.add.reduceat(times, first)
        a, b = self.leaves[a], self.leaves[b]
        real = a != NO_TERM
        return place[real], a[real], b[real], times[real]


def _compare(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """One block's share of every pair of sources, and each source's most characteristic terms in it."""
    groups = groups.sort_values("source").reset_index(drop=True)
    sources, totals = groups["source"].to_numpy(), groups["total"].to_numpy()
    lang, n_terms = groups["lang"].iloc[0], int(groups["terms"].iloc[0])
    column, names = pd.factorize(terms["term"], sort=True)
    counts = np.zeros((len(groups), len(names)), dtype=np.int64)
    counts[np.searchsorted(sources, terms["source"].to_numpy()), column] = terms["n"]
    everywhere = counts.sum(axis=0)
    values = np.zeros((len(groups), len(groups)), dtype=np.int64)
    if len(names):
        # Terms of like frequency side by side leave more equal subtrees.
        trees = SharedTrees(counts[:, np.argsort(-everywhere, kind="stable")])
        step = max(1, PAIRS // len(names))
        for row in range(len(groups)):
            for begin in range(row + 1, len(groups), step):
                others = np.arange(begin, min(begin + step, len(groups)))
                place, own, other, times = trees.leaf_pairs(row, others)
                other_total = totals[others][place]
                p, q = shares(own, totals[row], n_terms), shares(other, other_total, n_terms)
                np.add.at(values[row], others[place], times * price(p, q))
                np.add.at(values[:, row], others[place], times * price(q, p))
    a, b = np.nonzero(~np.eye(len(groups), dtype=bool))
    found = [pd.DataFrame({"source": sources[a], "part": "pair", "item": sources[b], "value": values[a, b]})]
    common = shares(everywhere, int(totals.sum()), n_terms) if len(names) else everywhere
    for row in range(len(groups) if len(names) else 0):
        held = np.flatnonzero(counts[row])
        own = shares(counts[row, held], totals[row], n_terms)
        held, own = held[own > common[held]], own[own > common[held]]
        value = price(own, common[held])
        best = np.argsort(-value, kind="stable")[:TOP_TERMS]  # ties stay in the order of the terms
        found.append(pd.DataFrame({"source": sources[row], "part": "term", "item": names[held[best]], "value": value[best]}))
    return pd.concat(found).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Exact divergence of each source from every other of its language, and its 200 most characteristic terms.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z in lower case, found in
    at least 3 documents of the language. With smoothed shares ``p`` of a term in the source and
    ``q`` elsewhere, in billionths, it contributes ``floor((p - q)^2 / q)``. Rows of ``part`` 'pair'
    hold the sum over all terms against another source (``item``); rows of 'term' hold the terms that
    are more frequent in the source than in its whole language. ``rank`` counts from 1 by value, then item.

    Null texts, languages and sources count as empty strings. A source without terms has smoothed
    shares like any other; in a language without terms all pairs have the value 0. Repeated rows
    count each time.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))])
    # Dealt by term once: the sums per source and the number of documents per language need no other shuffle.
    counts = (rows.mapInPandas(_count_terms, "lang string, source string, term string, n long, documents long")
              .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    held = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = stored(counts.withColumn("held", held).where(F.col("held") >= LEAST_DOCUMENTS).select("lang", "source", "term", "n"), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.count(F.lit(1)).alias("entries"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
                      F.ceil(F.coalesce("entries", F.lit(0)) / BLOCK_COUNTS).alias("blocks"))
              .withColumn("blocks", F.greatest("blocks", F.lit(1))))
    groups = stored(groups, "term-groups")
    blocks = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = (kept.join(groups.groupBy("lang").agg(F.max("blocks").alias("dealt_to")), "lang")
             .select("lang", F.pmod(F.xxhash64("term"), F.col("dealt_to")).alias("block"), "source", "term", "n"))
    compared = stored(dealt.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, part string, item string, value long"), "block-divergence")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = compared.where("part = 'term'")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)))

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitlens.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    """The same table in plain Python, with whole numbers of any size."""
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", x or "", s or "") for t, x, s in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        total = sum((counts[lang, s] for s in names), Counter())

        def shares(count, kept=kept):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + len(kept)) for t in kept}

        q = shares(total)
        for source in names:
            p = shares(counts[lang, source])
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), s) for s in names - {source}
                     for o in [shares(counts[lang, s])]]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("block", [200_000, 100])
def test_values_equal_plain_whole_number_arithmetic(corpus, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", block)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("The", "of", "été", "Ärz", "中", "x") for b in "abcdefghijklmnopqrstuvwxyz" * 3] + ["\u0085", "É", "é"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 90))) + "!1\x7f_A", rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, ""]))
            for _ in range(150)]
    rows += [(None, "en", "empty"), ("", "xx", "one"), ("once only", "xx", "two"), ("1 2 3", "yy", "alone"), ("Long wörd " * 40_000, "en", "a"),
             (rows[0][0], "en", "a"), (rows[0][0], "en", "a")]
    found = source_divergence.source_divergence(corpus(*zip(*rows, strict=True))).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected(rows)


def test_an_empty_table_gives_no_rows(corpus):
    assert source_divergence.source_divergence(corpus([])).count() == 0


def test_equal_subtrees_are_one_node_and_pairs_are_met_once():
    counts = np.array([[1, 2] * 512, [2, 1] * 512, [0] * 1024])
    trees = source_divergence.SharedTrees(counts)
    assert max(len(left) for left, _ in trees.levels) == 3
    place, own, other, times = trees.leaf_pairs(0, np.array([1, 2]))
    assert sorted(zip(place, own, other, times, strict=True)) == [(0, 1, 2, 512), (0, 2, 1, 512), (1, 1, 0, 512), (1, 2, 0, 512)]


def test_shares_are_exact_beyond_64_bit_products():
    counts = np.array([0, 5, 9_000_000_000_000])
    assert source_divergence.shares(counts, 10**13, 10**6).tolist() == [1 + 10**9 * (int(c) + 1) // (10**13 + 10**6) for c in counts]

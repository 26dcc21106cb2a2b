import random
from itertools import combinations

import numpy as np
import pytest

from visitlens.llm import ngram_join


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """Links between different sets of n-grams, found by comparing all of them, and their connected parts."""
    sets = {}
    for i, t in enumerate(texts):
        sets.setdefault(frozenset(grams(t)) or i, i)
    of = [sets[frozenset(grams(t)) or i] for i, t in enumerate(texts)]
    links, parent = dict.fromkeys(of, 0), {x: x for x in of}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations([x for x in sorted(set(of)) if grams(texts[x])], 2):
        x, y = grams(texts[a]), grams(texts[b])
        if len(x & y) >= 0.8 * len(x | y):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return [(of[i], links[of[i]], root(of[i])) for i in range(len(texts))]


@pytest.mark.parametrize("block", [1000, 7])
def test_links_equal_a_full_comparison(corpus, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "one", "one", "one two", "one  two\n", "a b c d e", "long " * 30_000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = corpus(texts)
    rows = sorted(ngram_join.similar_documents(docs).collect())
    assert [(r["text_id"], r["n_links"], r["class_id"]) for r in rows] == expected(texts)
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_pairs_go_only_when_the_posterior_is_below_the_tolerance():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for n in (25, 75, 125):
        fewest = ngram_join.fewest_matches(n)
        for m, stays in ((fewest, True), (fewest - 1, False)):
            density = grid**m * (1 - grid) ** (n - m)
            assert (density[grid >= 0.8].sum() / density.sum() >= 1e-6) == stays


def test_repeated_rows_and_an_empty_table(corpus):
    docs = corpus(["a b c d e f g", "x y z"])
    assert ngram_join.similar_documents(docs.unionByName(docs)).count() == 4
    assert ngram_join.similar_documents(corpus([])).count() == 0

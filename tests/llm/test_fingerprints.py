import random

import numpy as np
import pytest
import xxhash

from visitlens.llm import fingerprints


def plain_fingerprint(text):
    words = "".join(" " if c in " \t\n\v\f\r" else chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest position that links lead to, by comparing all pairs."""
    low = list(range(len(prints)))

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                first, last = sorted((root(i), root(j)))
                low[last] = first
    return [root(i) for i in range(len(prints))]


def test_components_equal_a_comparison_of_all_pairs(corpus):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "one two THREE", "a b c d", "a b c d e", "\u0085 x", "long words " * 50_000]
    for _ in range(15):
        base = rng.choices(words, k=rng.randint(30, 300))
        for _ in range(rng.randint(1, 15)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    rows = sorted(fingerprints.fingerprint_components(corpus(texts)).collect())
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == components(prints)
    assert len({r["component_id"] for r in rows}) < len({r["fingerprint"] for r in rows})


def signed(prints):
    return [p - (1 << 64) if p >> 63 else p for p in prints]


@pytest.mark.parametrize("block", [4096, 20])
def test_a_large_family_spread_over_many_batches(spark, monkeypatch, block):
    """Made-up fingerprints: one dense family, chains that leave it step by step, and others far from all."""
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    monkeypatch.setattr(fingerprints, "WIDE_BLOCK", 5 * block)
    rng = random.Random(4)
    base, prints = rng.getrandbits(64), set()
    while len(prints) < 600:
        prints.add(base ^ sum(1 << b for b in rng.sample(range(42, 64), rng.randint(0, 9))))
    for _ in range(40):
        chain = rng.choice(sorted(prints))
        for _ in range(5):
            chain ^= sum(1 << b for b in rng.sample(range(64), rng.randint(3, 6)))
            prints.add(chain)
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(100)})
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = fingerprints.similar_fingerprints(spark.createDataFrame([(p,) for p in signed(prints)], "fingerprint long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    root = {r["node"]: r["root"] for r in found}
    groups = {}
    for p, low in zip(signed(prints), components(prints), strict=True):
        groups.setdefault(low, set()).add(root.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(6)
    a = rng.integers(0, 2**64, 20_000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    found = [set(zip(*(x.tolist() for x in fingerprints.keys(p.view(np.int64))), strict=True)) for p in (a, b)]
    assert {place for _, place in found[0] & found[1]} == set(range(len(a)))
    assert len(found[0]) < 33 * len(a)


def test_the_code_is_perfect():
    differences = fingerprints.DIFFERENCES
    weights = np.bitwise_count(differences[:, 0].astype(np.uint64))
    assert weights.max() == 3 and (differences[:, 0] >= 0).all()
    assert ((differences[:, 1:] >= 0).all(axis=1) == (weights == 3)).all()


def test_repeated_rows_and_an_empty_table(corpus):
    docs = corpus(["a b c d e", "a b c d e"])
    rows = fingerprints.fingerprint_components(docs.unionByName(docs)).collect()
    assert sorted((r["doc_id"], r["component_id"], r["component_size"]) for r in rows) == [(0, 0, 4)] * 2 + [(1, 0, 4)] * 2
    assert fingerprints.fingerprint_components(corpus([])).count() == 0

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from visitlens.llm import queries, segmentation, token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def every_segmentation(text):
    """All ways to write a text with pieces, with their probabilities."""
    sp, weight = token_counts.processor(FILE), segmentation.vocabulary(FILE).weight
    ids = {sp.id_to_piece(i): i for i in range(259, sp.get_piece_size())}
    marked, found = "▁" + text.replace(" ", "▁"), {}

    def go(at, path, total):
        if at == len(marked):
            found[path] = np.exp(total)
        for end in range(at + 1, len(marked) + 1):
            if marked[at:end] in ids:
                i = ids[marked[at:end]]
                go(end, (*path, i), total + weight[i])

    go(0, (), 0.0)
    total = sum(found.values())
    return {k: v / total for k, v in found.items()}


@pytest.mark.parametrize("text", ["abc", "in a", "on  it", "it.1s"])
def test_samples_follow_the_exact_distribution_without_replacement(text):
    want, n = every_segmentation(text), 20_000
    found = list(segmentation.sample(range(n), [text] * n, FILE, 3))
    first, pairs = Counter(), Counter()
    for samples in found:
        paths = [tuple(map(int, s[1])) for s in samples]
        assert len(set(paths)) == 3
        assert all(abs(s[2] - np.log(want[p])) < 1e-6 for s, p in zip(samples, paths, strict=True))
        assert all(s[3] <= 0 for s in samples)
        first[paths[0]] += 1
        pairs[paths[0], paths[1]] += 1
    for path, p in want.items():
        assert abs(first[path] / n - p) < 5 * np.sqrt(p * (1 - p) / n) + 1e-3
    for (a, b), seen in pairs.items():
        p = want[a] * want[b] / (1 - want[a])
        assert abs(seen / n - p) < 5 * np.sqrt(p / n) + 1e-3


def test_inclusion_scores_weigh_samples_without_bias():
    """Dividing by the inclusion probability makes the sum of any function unbiased; here of 1 per probability."""
    found = list(segmentation.sample(range(20_000), ["abc"] * 20_000, FILE, 2))
    total = [sum(np.exp(s[2] - s[3]) for s in samples) for samples in found]
    assert abs(np.mean(total) - 1) < 5 * np.std(total) / np.sqrt(len(total))


def test_odd_texts_round_trip_and_do_not_depend_on_their_neighbours(corpus):
    rng = random.Random(4)
    parts = [" ", "  ", "a", "the", "word", "\n", "\t", "é", "中", "😀", "𐍈", "\x00", "1", "ing"]
    texts = [None, "", " ", "   ", "one two " * 30_000, "x" * 3000] + [
        "".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    docs = corpus(texts)
    rows = (segmentation.segmentations(docs, FILE, 3).withColumn("read", segmentation.decoded(FILE)).collect())
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert all(r["read"] == (texts[r["doc_id"]] or "") for r in rows)
    ids = Counter((r["doc_id"], tuple(r["ids"])) for r in rows)
    assert max(ids.values()) == 1
    again = segmentation.segmentations(docs.where("doc_id % 7 = 3"), FILE, 3).collect()
    assert {(r["doc_id"], r["sample"], tuple(r["ids"])) for r in again} <= {(r["doc_id"], r["sample"], tuple(r["ids"])) for r in rows}


def test_a_text_with_few_segmentations_gives_all():
    found = next(segmentation.sample([1], ["\n"], FILE, 5))
    assert [s[3] for s in found] == [0.0] and len(found) == 1


def test_the_query_decodes_what_it_sampled(spark, corpus, tmp_path):
    texts = ["two words", " é\n中 ", "", None]
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert {(r["doc_id"], r["decoded_md5"]) for r in rows} == {
        (i, hashlib.md5((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}


def test_an_empty_table(corpus):
    assert segmentation.segmentations(corpus([]), FILE).count() == 0


def test_memory_does_not_grow_with_the_number_of_texts_in_a_batch():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "of", "inwh", "tion", "and", "at"], k=500)) for _ in range(1200)]
    segmentation.vocabulary(FILE)
    tracemalloc.start()
    try:
        for _ in segmentation.sample(range(len(texts)), texts, FILE, 2):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80_000_000

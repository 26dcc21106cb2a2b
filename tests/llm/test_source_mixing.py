import re
from collections import Counter, defaultdict

from visitlens.llm import source_mixing


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, ceiling=2):
    """Share out by weight again and again until no source is above its ceiling."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        each = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if each[s] >= ceiling * sizes[s]]
        if not above:
            return fixed | each
        for s in above:
            fixed[s] = ceiling * sizes[s]
            left -= fixed[s]
        if len(fixed) == len(order):
            return fixed


def test_targets_sizes_and_repeats(corpus):
    texts, sources = [], []
    for i in range(300):
        sources.append([None, "b", "a", "é", "tiny"][0 if i % 7 == 0 else 4 if i == 101 else 1 + i % 3])
        texts.append([None, "", " \t\n"][i % 3] if i % 50 == 0 else " w\n" * (i % 40 + 1) * (60 if i == 77 else 1))
    docs = corpus(texts, sources=sources)
    docs = docs.unionByName(docs.where("doc_id = 5"))
    rows = source_mixing.mix_sources(docs, block_words=16).collect()
    assert len(rows) == 301
    texts, sources = texts + [texts[5]], sources + [sources[5]]
    sizes, taken, target = defaultdict(int), Counter(), {}
    for text, source in zip(texts, sources, strict=True):
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert r["source_size"] == sizes[source]
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    for source, want in expected_targets(sizes).items():
        assert abs(target[source] - want) <= 1e-6 * want
        assert abs(taken[source] - want) <= 1
    again = source_mixing.mix_sources(docs.repartition(7), block_words=16).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_the_schedule_is_even_everywhere(spark):
    sources = spark.createDataFrame([(0, "a", 60_000, 60_000.0), (1, "b", 20_000, 30_000.0), (2, "c", 10_000, 10_000.0)],
                                    "source_no long, source string, source_size long, target double")
    slots = sorted(source_mixing.schedule(sources, 10).collect(), key=lambda r: r["slot"])
    for begin in range(0, 9000, 1000):
        part = Counter(r["source_no"] for r in slots[begin:begin + 1000])
        assert abs(part[0] - 600) < 10 and abs(part[1] - 300) < 10 and abs(part[2] - 100) < 10


def test_the_mix_holds_the_texts_with_their_spaces(corpus):
    texts = ["".join(f" {i}w{k}\n" for k in range(20 + i)) + "\t" for i in range(12)] + [None, " "]
    docs = corpus(texts, sources=["a", "b"] * 7)
    mix = source_mixing.mixed_texts(docs, block_words=16).orderBy("slot", "place").collect()
    counts = {r["doc_id"]: r for r in source_mixing.mix_sources(docs, block_words=16).collect()}
    assert sorted(counts.values()) == sorted(source_mixing.planned_words(docs, block_words=16).collect())
    words, passages = Counter(), defaultdict(list)
    for r in mix:
        assert r["text"] in texts[r["doc_id"]]
        words[r["doc_id"]] += len(r["text"].split())
        passages[r["doc_id"]].append(r["text"])
    assert all(words[i] == r["taken"] for i, r in counts.items())
    whole = [i for i, r in counts.items() if r["size"] and r["taken"] == r["size"]]
    assert whole and all("".join(passages[i]) == texts[i] for i in whole)


def test_an_empty_table_and_one_without_words(corpus):
    assert source_mixing.mix_sources(corpus([])).count() == 0
    assert [r["taken"] for r in source_mixing.mix_sources(corpus([None, " "])).collect()] == [0, 0]

from itertools import permutations

import numpy as np

from visitlens.llm import filter_audit


def failing(texts):
    """The filters that each text fails, stated plainly."""
    found = []
    for i, text in enumerate(t or "" for t in texts):
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        fails = ["A"] if len(words) < 100 else []
        fails += ["B"] if 100 * len(set(words)) < 80 * len(words) else []
        fails += ["C"] if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else []
        fails += ["D"] if any(c in "#$%&*|" for c in text) else []
        fails += ["E"] if text in [t or "" for t in texts[:i]] else []
        found.append(set(fails))
    return found


def expected(texts, langs, good, toxic):
    rows, fails = {}, failing(texts)
    for part in {x or "" for x in langs}:
        ids = [i for i, x in enumerate(langs) if (x or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                earlier = [i for i in ids if i not in left and name in fails[i]]
                left = [i for i in left if i not in gone]
                total[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(earlier), sum(fails[i] == {name} for i in ids),
                    sum(i in good for i in gone), sum(i in toxic for i in gone), name]
        for row in (r for k, r in rows.items() if k[0] == part):
            row[-1] = total[row[-1]]
    return rows


def test_every_order_equals_running_the_filters_one_by_one(corpus, spark):
    prose = " ".join(f"word{i}é" for i in range(120))
    texts = [None, "", prose, prose, prose + " #", prose.upper(), "a " * 200, prose + " x", "SHORT", prose + " $", prose,
             "No*TE", "a " * 200, "  \u0085", " ".join(f"w{i}" for i in range(50_000)), prose]
    langs = ["en", None, "en", "en", "en", "de", "de", "", "de", "en", "de", "en", "en", "fr", "en", "en"]
    labels = spark.createDataFrame([(2, 1, 0), (3, 1, 1), (3, 1, 0), (5, 0, 1), (10, 1, None), (11, None, 1), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(corpus(texts, langs), labels).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:10]) for r in found} == expected(
        texts, langs, {2, 3, 10}, {3, 5, 11})
    assert len(found) == 4 * 120 * 5


def test_repeated_rows_and_missing_ids_are_defined(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (None, "y", "en")], "doc_id long, text string, lang string")
    rows = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in rows] == [(3, 1)]
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0


def test_bits_are_counted_by_position():
    words = np.random.default_rng(1).integers(0, 2**32, 1003, dtype=np.uint32)
    assert filter_audit.bit_counts(words).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(32)]

import os
import random

import pytest

from visitlens.llm import line_dedup
from visitlens.session import shared_root


def expected(texts):
    """Compare every line with all earlier ones."""
    earlier, out = [], []
    for text in texts:
        if text is None:
            out.append((None, 0))
            continue
        kept, gone = [], 0
        for line in text.split("\n"):
            words = set(line.split())
            if words and any(len(words & w) >= 0.8 * len(words | w) for w in earlier):
                gone += 1
            else:
                kept.append(line)
            if words:
                earlier.append(words)
        out.append(("\n".join(kept), gone))
    return out


@pytest.mark.parametrize("seed", range(2))
def test_removed_lines_equal_a_full_comparison(corpus, seed):
    rng = random.Random(seed)
    words = [f"w{min(rng.randrange(1, 300), rng.randrange(1, 300))}" for _ in range(2000)]
    texts = [None, "", "\n \n", "one", "one\none two\ntwo one", "a b c d e\na b c d f\na b c d e f", "long " * 40_000]
    bases = [rng.choices(words, k=rng.randint(3, 40)) for _ in range(25)]
    for _ in range(80):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(bases)) if rng.random() < 0.7 else rng.choices(words, k=rng.randint(1, 30))
            for _ in range(rng.randint(0, 4)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    rows = sorted(line_dedup.without_repeated_lines(corpus(texts)).collect())
    assert [(r["text"], r["n_removed"]) for r in rows] == expected(texts)
    assert rows[0]["key"] == "x"


def test_a_column_named_like_the_removed_lines_stays(corpus):
    docs = corpus(["a b\na b"]).withColumnRenamed("key", "removed_lines")
    row = line_dedup.without_repeated_lines(docs).first()
    assert (row["text"], row["n_removed"], row["removed_lines"]) == ("a b", 1, "x")


def test_repeated_rows_and_an_empty_table(corpus):
    docs = corpus(["a b\na b", "c"])
    rows = line_dedup.without_repeated_lines(docs.unionByName(docs)).collect()
    assert sorted(r["text"] for r in rows) == ["a b", "a b", "c", "c"]
    assert line_dedup.without_repeated_lines(corpus([])).count() == 0


def test_working_tables_are_gone_once_the_repeated_lines_are_known(spark, corpus):
    before = set(os.listdir(shared_root(spark)))
    line_dedup.without_repeated_lines(corpus(["a b\na b", "c"]))
    left = set(os.listdir(shared_root(spark))) - before
    assert {name.rsplit("-", 1)[0] for name in left} <= {"repeated-lines", "lineage"}


def test_a_set_that_stopped_looking_early_still_finds_its_match(corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "FIRST_MATCHES", 1)
    monkeypatch.setattr(line_dedup, "_compared", _earliest_only(line_dedup._compared))
    words = [f"w{i}" for i in range(20)]
    other = " ".join([*words[:2], *(f"x{i}" for i in range(18))])
    docs = corpus([other, " ".join(words), " ".join([*words[:19], "new"])])
    assert [r["n_removed"] for r in sorted(line_dedup.without_repeated_lines(docs).collect())] == [0, 0, 1]


def _earliest_only(compare):
    """Offers the very first set in place of the right one, and says that the search stopped there."""
    def compared(entries, threshold):
        return compare(entries, threshold).assign(other_no=0, more=True)

    return compared

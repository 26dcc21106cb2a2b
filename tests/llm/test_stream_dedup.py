import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from visitlens.llm import stream_dedup

TEXTS = [None, "", " \t", "a b", "ab", "a  b", "a\nb ", "é", "E", "a\xa0b", "ab" * 40_000, "a b" * 40_000] + [f"w{i % 9}" for i in range(60)]


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    out = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = (keep, len(ids), i == keep, hashlib.sha256(content.encode()).hexdigest())
    return out


def weak(content):
    """A digest with three values, so that different texts share one."""
    return (F.length(content) % 3).cast("string")


@pytest.mark.parametrize("digest", [stream_dedup.sha256, weak])
def test_groups_equal_a_plain_grouping_after_several_batches(spark, corpus, tmp_path, digest):
    folder, groups, progress = (str(tmp_path / x) for x in ("docs", "groups", "progress"))
    docs = corpus(TEXTS)
    for part in range(3):
        docs.where(F.col("doc_id") % 3 == part).write.mode("append").parquet(folder)
        stream_dedup.update_groups(spark, folder, groups, progress, digest=digest)
    found = stream_dedup.resolve(spark.read.parquet(folder), stream_dedup.current_groups(spark, groups), digest=digest)
    want = expected(TEXTS)
    rows = found.collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert tuple(r)[1:4] == want[r["doc_id"]][:3]
        assert digest is weak or r["text_sha256"] == want[r["doc_id"]][3]


def test_state_names_the_file_that_holds_a_kept_text(spark, corpus, tmp_path):
    folder, groups = str(tmp_path / "docs"), str(tmp_path / "groups")
    corpus(["a", "a "]).write.parquet(folder)
    stream_dedup.update_groups(spark, folder, groups, str(tmp_path / "progress"))
    entry = stream_dedup.current_groups(spark, groups).first()
    assert entry["keep_key"] == 1
    assert spark.read.parquet(entry["file"]).where("doc_id = 1").count() == 1


def test_an_empty_table(spark, corpus, tmp_path):
    folder, groups = str(tmp_path / "docs"), str(tmp_path / "groups")
    corpus([]).write.parquet(folder)
    stream_dedup.update_groups(spark, folder, groups, str(tmp_path / "progress"))
    assert stream_dedup.resolve(spark.read.parquet(folder), stream_dedup.current_groups(spark, groups)).count() == 0

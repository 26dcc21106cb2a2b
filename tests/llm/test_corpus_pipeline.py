from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = corpus_pipeline.documents(spark, sf001)
    columns, seen = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage-test")
        seen.append(docs.count())
        assert name == "SentencePiece encoding" or docs.columns == columns
    assert seen[1] >= 0.97 * seen[0] and seen[2] >= 0.8 * seen[0] and seen[3] >= 0.95 * seen[2]
    assert seen[5] == 2 * seen[4]


def test_repeated_and_null_ids_neither_multiply_nor_vanish(spark, corpus):
    texts = [" ".join(f"{w}{i}" for w in "one two three four five six seven eight nine ten".split()) for i in range(6)]
    docs = corpus(texts).select(F.when(F.col("doc_id") < 4, F.col("doc_id")).alias("doc_id"), "text", "lang", "source", "n_chars")
    repeated = docs.unionByName(docs.where("doc_id = 1").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy"))
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_copies):
        assert sorted(r["text"] for r in stage(spark, repeated, "").collect()) == texts
    mixed = corpus_pipeline.mix_sources(spark, repeated, "").groupBy("text").count().collect()
    assert {r["text"] for r in mixed} == set(texts) and max(r["count"] for r in mixed) <= 2 * 21


def test_a_corpus_without_labels_keeps_its_texts(spark, corpus):
    docs = corpus(["some words", "12 34", None], langs=[None] * 3)
    assert [r["text"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == ["some words"]


def test_an_empty_corpus(spark, corpus):
    docs = corpus([]).select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0

from visitlens.llm import language_id, queries

TRAIN = [("the cat and the dog are in the house with them", "en"), ("where is the other one that they had", "en"),
         ("der Hund und die Katze sind nicht im Haus", "de"), ("das ist ein schöner Tag für uns alle", "de"),
         (None, "en"), ("x", None)]


def predict(docs, model):
    rows = docs.select("doc_id", language_id.language_of(model).alias("found")).select("doc_id", "found.*").collect()
    return {r["doc_id"]: r for r in rows}


def test_learns_and_defines_odd_texts(corpus):
    model = language_id.train(corpus([t for t, _ in TRAIN], [x for _, x in TRAIN]))
    assert model.languages == ("de", "en")
    odd = [None, "", "123 !? \n", "the dog and the cat", "die Katze und der Hund", "the " * 300_000, "the dog and the cat"]
    found = predict(corpus(odd), model)
    assert [found[i]["lang_pred"] for i in range(7)] == ["und"] * 3 + ["en", "de", "en", "en"]
    assert found[3]["score"] == found[6]["score"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_a_model_of_nothing_knows_no_language(corpus):
    model = language_id.train(corpus([]))
    assert predict(corpus(["some text"]), model)[0]["lang_pred"] == "und"


def test_neighbouring_texts_do_not_affect_each_other(corpus):
    model = language_id.train(corpus([t for t, _ in TRAIN], [x for _, x in TRAIN]))
    texts = [t for t, _ in TRAIN if t]
    together = language_id.classify(texts, model)
    alone = [language_id.classify([t], model) for t in texts]
    assert together[0] == [a[0][0] for a in alone]
    assert abs(together[1] - [a[1][0] for a in alone]).max() < 1e-6


def test_held_out_accuracy(spark, sf01):
    found = queries.languages(spark, sf01).join(queries.documents(spark, sf01).select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.where("lang_pred = lang").count() >= 0.98 * held_out.count() > 0


def test_many_languages_share_a_bounded_matrix(corpus):
    names = [f"l{i:03d}" for i in range(600)]
    # Words made up so that each language has its own letters.
    texts = [" ".join([chr(0x4E00 + 3 * i + k) * 2 for k in range(3)] * 3) for i in range(600)]
    docs = corpus(texts, langs=names)
    model = language_id.train(docs)
    assert len(model.languages) == 600 and model.log_prob.size < language_id.MAX_MATRIX + 600 and model.merged_bits == 1
    found, _ = language_id.classify(texts, model)
    assert sum(a == b for a, b in zip(found, names, strict=True)) > 590

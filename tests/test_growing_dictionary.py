"""A dictionary that only grows: codes stay, new values follow, repeated tables add nothing."""

from visitlens.operators.encoding import grow_dictionary, read_dictionary
from visitlens.plans import feature_jobs


def test_versions_append_values_in_order(spark, tmp_path):
    store = str(tmp_path / "d")
    first = spark.createDataFrame([("b", True, "x"), ("a", None, "x"), ("é", True, "x"), ("b ", False, "x")], "t string, flag boolean, gone string")
    second = spark.createDataFrame([("B", "n"), (None, "m"), ("a", "n"), ("z", None)], "t string, new string")
    grow_dictionary(first, ["t", "flag", "gone"], store, 1)
    before = {tuple(r) for r in read_dictionary(spark, store, 1).collect()}
    assert before == {("t", "a", 0, 1), ("t", "b", 1, 1), ("t", "b ", 2, 1), ("t", "é", 3, 1), ("flag", "False", 0, 1), ("flag", "True", 1, 1),
                      ("flag", "nan", 2, 1), ("gone", "x", 0, 1)}
    for _ in range(2):  # the second time repeats a write, as after a failure
        grow_dictionary(second, ["t", "new"], store, 2)
        after = {tuple(r) for r in read_dictionary(spark, store, 2).collect()}
        assert after - before == {("t", "B", 4, 2), ("t", "nan", 5, 2), ("t", "z", 6, 2), ("gone", "nan", 1, 2),
                                  ("new", "m", 0, 2), ("new", "n", 1, 2), ("new", "nan", 2, 2)}
    grow_dictionary(first, ["t", "flag", "gone"], store, 3)
    assert {tuple(r) for r in read_dictionary(spark, store, 3).collect()} == after


def test_applied_codes_lead_back_to_the_cells(spark, sf001):
    rows = [r.asDict() for r in feature_jobs.label_encode_applied(spark, sf001).collect()]
    names = {(r.column_name, r.code): r.value for r in feature_jobs.label_encode(spark, sf001).collect()}
    table = {}
    for r in feature_jobs.full_features(spark, sf001).collect():
        table.setdefault((r.fullVisitorId, r.visitId), set()).add(r.channelGrouping)
    assert {r["dataset"] for r in rows} == {"train", "test"}
    for column in set(rows[0]) - {"dataset", "fullVisitorId", "visitId", "visitStartTime"}:
        codes = {r[column] for r in rows}
        assert codes == set(range(len(codes))), column
    assert all(names["channelGrouping", r["channelGrouping"]] in table[r["fullVisitorId"], r["visitId"]] for r in rows if r["dataset"] == "train")

"""Fold-model plumbing on a small export with a small tree budget."""

import math
from dataclasses import replace

import pytest
from visitlens.plans import model_jobs


def test_leaves_of_sampled_and_penalised_trees(spark, sf001):
    params = replace(model_jobs.REGULARISED_PARAMS, max_trees=4, patience=2)
    trees = {}
    for r in model_jobs.regularised_group_cv(spark, sf001, params).collect():
        size = max(abs(r.residual_sum) - 0.1, 0) / (r.rows + 0.1)
        assert abs(r.leaf_value - r.learning_rate * math.copysign(size, r.residual_sum)) < 1e-9
        trees.setdefault((r.fold, r.tree), []).append(r.rows)
    found = model_jobs.cv_models(spark, sf001, "usergroup", params)
    sizes = {r["fold"]: r["count"] for r in found.data.groupBy("fold").count().collect()}
    assert {f for f, _ in trees} == set(range(10))
    for (fold, _), rows in trees.items():
        n = sum(sizes.values()) - sizes[fold]
        assert min(rows) >= 20 and abs(sum(rows) - 0.9 * n) <= 2 * math.sqrt(n)

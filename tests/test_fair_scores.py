"""Scores corrected for reviewers' habits, against a dense solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.operators.fair_scores import WEIGHT, fair_product_scores
from reviewlens.sources.tables import read_reviews
from tests.conftest import spark_rows


def dense_scores(rows):
    """Fair scores of (user, product, score) rows from the full matrix of both kinds of offsets."""
    users, u = np.unique([r[0] for r in rows], return_inverse=True)
    products, p = np.unique([r[1] for r in rows], return_inverse=True)
    scores = np.array([r[2] for r in rows])
    one_hot = np.zeros((len(rows), len(users) + len(products)))
    one_hot[np.arange(len(rows)), u] = one_hot[np.arange(len(rows)), len(users) + p] = 1
    offsets = np.linalg.solve(one_hot.T @ one_hot + WEIGHT * np.eye(one_hot.shape[1]), one_hot.T @ (scores - scores.mean()))
    return dict(zip(products.tolist(), scores.mean() + offsets[len(users):], strict=True))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_equal_to_a_dense_solution(spark, request, scale):
    reviews = read_reviews(spark, request.getfixturevalue(scale))
    expect = dense_scores(spark_rows(reviews.select("user_id", "product_id", "score")))
    got = {r.product_id: r.fair_score for r in fair_product_scores(reviews).collect()}
    assert got.keys() == expect.keys()
    assert all(abs(got[p] - expect[p]) < 1e-6 for p in expect)


def test_a_harsh_reviewer_counts_less_against_a_product(spark):
    # Made-up rows: H gives everything 1 or 2, the others like what they see.
    rows = [("H", f"P{i}", 1.0) for i in range(30)] + [(f"U{i}", f"P{i}", 5.0) for i in range(10)]
    rows += [("H", "A", 2.0), ("U1", "B", 2.0)]
    got = {r.product_id: r for r in fair_product_scores(
        spark.createDataFrame(rows, "user_id string, product_id string, score double")).collect()}
    assert got["A"].avg_score == got["B"].avg_score == 2.0
    assert got["A"].fair_score > got["B"].fair_score


def test_odd_rows(spark):
    rows = [("U", "P", 4.0), ("U", "P", 4.0), (None, "P", 4.0), ("U", "Q", None)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, score double")
    assert sorted(spark_rows(fair_product_scores(df))) == [("P", 3, 4.0, 4.0), ("Q", 1, None, 4.0)]
    assert spark_rows(fair_product_scores(df.limit(0))) == []

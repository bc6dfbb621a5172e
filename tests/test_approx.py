"""Approximate answers against their stated bounds."""

from __future__ import annotations

import pytest

from reviewlens.operators import approx
from reviewlens.plans import jobs
from reviewlens.sources.tables import REVIEW_SCHEMA, read_reviews
from tests.conftest import spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact_p = spark_rows(jobs.product_count(spark, folder))[0][0]
    exact_u = spark_rows(jobs.user_count(spark, folder))[0][0]
    assert abs(spark_rows(jobs.approx_product_count(spark, folder))[0][0] - exact_p) <= 0.05 * exact_p
    assert abs(spark_rows(jobs.approx_user_count(spark, folder))[0][0] - exact_u) <= 0.05 * exact_u


def test_heavy_hitter_word_rule(spark):
    # Made-up texts: the empty text is one empty word, an all-space text has none.
    rows = [("P", "U", None, "0/0", 1.0, 0, None, t) for t in ["", "  ", "a  b ", None, "a"] * 50]
    got = dict(spark_rows(approx.heavy_hitter_words(spark.createDataFrame(rows, REVIEW_SCHEMA))))
    assert got == {"": 100, "a": 100, "b": 50}


def test_product_review_counts_bounds(spark, odd):
    got = dict(spark_rows(jobs.approx_product_review_counts(spark, odd)))
    exact = dict(spark_rows(read_reviews(spark, odd).groupBy("product_id").count()))
    total = sum(exact.values())
    assert set(got) == set(exact)
    assert all(exact[p] <= got[p] <= exact[p] + 0.0001 * total for p in exact)

"""Co-review graph and PageRank."""

from __future__ import annotations

import pyarrow as pa
import pytest

from reviewlens.operators import  similar
from reviewlens.plans import jobs
from reviewlens.sources.tables import REVIEW_SCHEMA, read_reviews
from tests.conftest import duck_rows, same_rows, spark_rows


def reviews_of(spark, pairs):
    return spark.createDataFrame([(p, u, None, "0/0", 4.0, 0, None, "x") for p, u in pairs], REVIEW_SCHEMA)


def test_approx_edge_count_within_five_percent(spark, sf001):
    exact = spark_rows(jobs.co_review_edge_count(spark, sf001))[0][0]
    estimate = spark_rows(jobs.approx_co_review_edge_count(spark, sf001))[0][0]
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_similar_products_match_duckdb(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sql = similar.SIMILAR_PRODUCTS_SQL.format(n=jobs.SIMILAR_PRODUCTS)
    assert same_rows(spark_rows(jobs.similar_products(spark, folder)), duck_rows(folder, sql))


def test_split_keeps_every_review(spark, sf001):
    rows = jobs.split_train_test(spark, sf001)
    total, test = rows.count(), rows.where("part = 'test'").count()
    assert total == read_reviews(spark, sf001).count()
    assert abs(test - 0.2 * total) <= 3 * total ** 0.5

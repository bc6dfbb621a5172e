"""Request resolution, candidate generation and ALS recommendations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reviewlens.operators.ranking import dense_index
from reviewlens.plans import jobs
from reviewlens.sources import requests
from reviewlens.sources.tables import REVIEW_REQUESTS_SCHEMA, REVIEW_SCHEMA, read_reviews
from tests.conftest import duck_rows, same_rows, spark_rows

@pytest.mark.parametrize("job,sql", [
    (jobs.known_users, requests.KNOWN_USERS_SQL),
])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_pairs_match_duckdb(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql))


def test_requests_are_exact_strings(spark):
    reviews = spark.createDataFrame(
        [("P1", "QA", None, "0/0", 5.0, 0, None, "x"), ("P1", "unknown", None, "0/0", 3.0, 0, None, "y")],
        REVIEW_SCHEMA)
    # Request lines: two path lines, then users as typed (made up for the test).
    reqs = spark.createDataFrame(
        [("r.txt", 1, "/in"), ("r.txt", 2, "/out"), ("r.txt", 3, "QA"), ("r.txt", 4, "QA "),
         ("r.txt", 5, "qa"), ("r.txt", 6, ""), ("r.txt", 7, "unknown"), ("r.txt", 8, "QA"),
         ("r.txt", 9, "QZ")], REVIEW_REQUESTS_SCHEMA)
    got = sorted(r[0] for r in requests.known_users(reviews, reqs).collect())
    assert got == ["QA", "unknown"]


def test_dense_index_is_a_bijection(spark, odd):
    idx = dense_index(read_reviews(spark, odd), "user_id")
    n = read_reviews(spark, odd).select("user_id").distinct().count()
    values = sorted(r[0] for r in idx.select("idx").collect())
    assert values == list(range(n))
    assert idx.select("id").distinct().count() == n


def test_ratings_keep_every_row(spark, odd):
    r = read_reviews(spark, odd)
    ratings = jobs.build_ratings(spark, odd)
    assert ratings.count() == r.count()
    assert ratings.where(F.col("user_idx").isNull() | F.col("product_idx").isNull()).count() == 0


def test_als_map_runs_over_all_evaluation_users(spark, sf001):
    row = spark_rows(jobs.als_map_evaluation(spark, sf001))[0]
    users = jobs.average_precision_by_mean(spark, sf001).count()
    assert 0.0 <= row[0] <= 1.0
    assert row[1] == users

"""Score, count, word and helpfulness queries against DuckDB statements and hand-made rows."""

from __future__ import annotations

import pytest

from reviewlens.functions import round5
from reviewlens.operators import history, keywords, scores
from reviewlens.plans import jobs
from reviewlens.sources.tables import REVIEW_SCHEMA
from tests.conftest import duck_rows, same_rows, spark_rows

SQL_CASES = [
    (jobs.average_score, scores.AVERAGE_SCORE_SQL, False),
    (jobs.product_average_score, scores.PRODUCT_AVERAGE_SCORE_SQL.format(fragment=jobs.PRODUCT_FRAGMENT), False),
    (jobs.product_average_score_exact,
     scores.PRODUCT_AVERAGE_SCORE_EXACT_SQL.format(product=jobs.PRODUCT_EXACT), False),
    (jobs.top_products_by_average, scores.TOP_PRODUCTS_BY_AVERAGE_SQL.format(k=jobs.TOP_K_PRODUCTS), True),
    (jobs.best_product, scores.TOP_PRODUCTS_BY_AVERAGE_SQL.format(k=1), True),
    (jobs.top_products_by_review_count,
     scores.TOP_PRODUCTS_BY_REVIEW_COUNT_SQL.format(k=jobs.TOP_K_PRODUCTS), True),
    (jobs.most_reviewed_product, scores.TOP_PRODUCTS_BY_REVIEW_COUNT_SQL.format(k=1), True),
    (jobs.best_product_with_min_reviews,
     scores.BEST_PRODUCT_WITH_MIN_REVIEWS_SQL.format(n=jobs.MIN_REVIEWS), False),
    (jobs.best_product_min_reviews_sweep,
     scores.BEST_PRODUCT_MIN_REVIEWS_SWEEP_SQL.format(
         levels=", ".join(str(n) for n in jobs.MIN_REVIEWS_SWEEP)), False),
    (jobs.product_count, scores.PRODUCT_COUNT_SQL, False),
    (jobs.user_count, scores.USER_COUNT_SQL, False),
    (jobs.product_score_summary, scores.PRODUCT_SCORE_SUMMARY_SQL, False),
    (jobs.user_activity_summary, scores.USER_ACTIVITY_SUMMARY_SQL, False),
    (jobs.repeated_review_rows, scores.REPEATED_REVIEW_ROWS_SQL, False),
    (jobs.review_history_features, history.REVIEW_HISTORY_FEATURES_SQL, False),
    (jobs.product_keywords, keywords.PRODUCT_KEYWORDS_SQL.format(k=jobs.PRODUCT_KEYWORDS), False),
    (jobs.monthly_review_volume, scores.MONTHLY_REVIEW_VOLUME_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql, ordered):
    folder = request.getfixturevalue(scale)
    assert same_rows(spark_rows(job(spark, folder)), duck_rows(folder, sql), ordered)


def edge_reviews(spark):
    # Invented rows that pin ties, repeats, empty texts and vote forms.
    rows = [
        ("P1", "U1", "1/2", 5.0, "good  film"),
        ("P1", "U2", "0/0", 4.0, "Good film "),
        ("P1", "U2", "3/4", 3.0, ""),
        ("P10", "U1", "5/0", 1.0, " film"),
        ("P10", "U3", "1/320", 2.0, "film."),
        ("P2", "U4", "1/64", 5.0, "  "),
        ("P3", "U10", "2/4", 4.0, "bad film"),
    ]
    full = [(p, u, "name", h, s, 0, "sum", t) for p, u, h, s, t in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_round5_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1 / 64,), (1 / 320,), (3 / 320,), (2.5e-6,), (0.0,)], "x double")
    got = [r[0] for r in df.select(round5("x")).collect()]
    assert got == [0.01562, 0.00313, 0.00937, 0.0, 0.0]


def test_negative_k_is_rejected(spark):
    r = edge_reviews(spark)
    with pytest.raises(ValueError):
        scores.top_products_by_review_count(r, -1)


def test_monthly_volume_uses_utc_days_and_skips_missing_times(spark):
    # Made-up rows: one late on 30 January and one at the first second of February (UTC).
    rows = [("P1", "U1", None, "0/0", 4.0, 1_106_611_199 + 86_400 * 6, None, "a"),
            ("P1", "U2", None, "0/0", 2.0, 1_107_216_000, None, "b"),
            ("P2", "U2", None, "0/0", 5.0, None, None, "c")]
    r = spark.createDataFrame(rows, REVIEW_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted(spark_rows(scores.monthly_review_volume(r)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("2005-01", 1, 1, 4.0), ("2005-02", 1, 1, 2.0)]


def test_words_are_counted_by_as_many_tasks_as_there_are_reviews_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keywords, "TASK_REVIEWS", 5)
    monkeypatch.setattr(keywords, "LISTED", 20)
    written, materialize = {}, keywords.materialize
    monkeypatch.setattr(keywords, "materialize", lambda df, name: written.setdefault(name, materialize(df, name)))
    # Made-up reviews: one product has a third of them, some texts or product ids are missing, and some rows are repeated.
    rows = [(f"P{i % 40}" if i % 3 else "P0", f"U{i}", None, "0/0", 4.0, 0, None, f"the film {i % 7} w{i % 11}  x{i}") for i in range(240)]
    rows += rows[:9] + [(None, "U", None, "0/0", 4.0, 0, None, "the end")] * 7
    rows += [("P1", "U", None, "0/0", 4.0, 0, None, t) for t in (None, "", "  ")] + [("P99", "U", None, "0/0", 4.0, 0, None, None)]
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/reviews")
    reviews = spark.read.parquet(f"{tmp_path}/reviews")
    found = spark_rows(keywords.product_keywords(reviews, 4))
    sql = keywords.PRODUCT_KEYWORDS_SQL.format(k=4).replace("FROM reviews", f"FROM read_parquet('{tmp_path}/reviews/*.parquet')")
    assert same_rows(found, duck_rows(str(tmp_path / "none"), sql))
    # More tasks than the session's 8 shuffle partitions wrote the counts, each those of its own products.
    assert len(written["product-words"].inputFiles()) > 16


def test_keywords_of_no_reviews(spark):
    assert spark_rows(keywords.product_keywords(spark.createDataFrame([], REVIEW_SCHEMA), 3)) == []

"""Command files, command reports and text report lines."""

from __future__ import annotations

from reviewlens.plans import jobs
from tests.conftest import  spark_rows


def test_query_report_lines(spark, sf001):
    lines = spark_rows(jobs.query_report_lines(spark, sf001))
    top = spark_rows(jobs.top_products_by_review_count(spark, sf001))
    assert lines[0] == (1, "reviewCountPerMovieTopKMovies 4")
    assert lines[1:] == [(i + 2, f"Movie product id = [{p}], reviews count [{n}].")
                         for i, (p, n) in enumerate(top)]


def test_command_report_agrees_with_the_single_queries(spark, sf001):
    report = [r.line for r in jobs.command_report(spark, sf001)
              .where("command_file like '%run-01.txt'").orderBy("line_no").collect()]
    top = spark_rows(jobs.top_products_by_average(spark, sf001, k=4))
    movies = [f"Movie{{productId='{p}', score={s}}}" for p, s in top]
    start = report.index("getTopKMoviesAverage 4") + 1
    assert report[start:start + 4] == movies
    helpful = spark_rows(jobs.top_helpful_users(spark, sf001, k=100))
    start = report.index("topKHelpfullUsers 100") + 1
    assert report[start:start + len(helpful)] == [f"User id = [{u}], helpfulness [{h}]." for u, h in helpful]
    words = spark_rows(jobs.top_words(spark, sf001, k=100))
    start = report.index("moviesReviewWordsCount 100") + 1
    assert report[start:start + 100] == [f"Word = [{w}], number of occurrences [{n}]." for w, n in words]
    best = spark_rows(jobs.best_product_with_min_reviews(spark, sf001, n=20))
    assert ("Most popular movie with highest average score, reviewed by at least 20 users "
            + (best[0][0] if best else "")) in report

"""What was known about a review's product and reviewer before it was written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import count_before

COLUMNS = ("product_id", "user_id", "score", "review_time")
# Seconds of one block of the running sums.
BLOCK_SECONDS = 1 << 16


def _earlier(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and time: number and mean score of the key's reviews before that time.

    Rows are added up per key and time first, and the running sums go by blocks
    of time, so a reviewer or product with very many rows never meets in one task.
    """
    times = rows.where(F.col("review_time").isNotNull()).groupBy(key, "review_time").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"))
    return count_before(times, key, "review_time", ["n", "scored", "total"], block=BLOCK_SECONDS).select(
        key, "review_time", F.col("before_n").alias(f"{name}_reviews"),
        F.try_divide("before_total", "before_scored").alias(f"{name}_mean"))


def review_history_features(reviews: DataFrame, later: DataFrame) -> DataFrame:
    """Every row of both tables with the number and mean score of earlier reviews.

    Earlier reviews of the same product and by the same reviewer are those of
    either table with a smaller review_time; rows of the same time know nothing
    of each other. Rows without a time get nulls and are nobody's past.
    """
    rows = (reviews.select(F.lit("reviews").alias("source"), *COLUMNS)
            .unionByName(later.select(F.lit("holdout_reviews").alias("source"), *COLUMNS)))
    return (rows.join(_earlier(rows, "product_id", "product"), ["product_id", "review_time"], "left")
            .join(_earlier(rows, "user_id", "user"), ["user_id", "review_time"], "left")
            .select("source", *COLUMNS, "product_reviews", "product_mean", "user_reviews", "user_mean"))


# The same result as an SQL statement (DuckDB dialect), checked by the tests.
REVIEW_HISTORY_FEATURES_SQL = """
WITH rows AS (
  SELECT 'reviews' AS source, product_id, user_id, score, review_time FROM reviews
  UNION ALL SELECT 'holdout_reviews', product_id, user_id, score, review_time FROM holdout_reviews)
SELECT *, count(*) OVER product AS product_reviews, avg(score) OVER product AS product_mean,
       count(*) OVER reviewer AS user_reviews, avg(score) OVER reviewer AS user_mean
FROM rows WHERE review_time IS NOT NULL
WINDOW product AS (PARTITION BY product_id ORDER BY review_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       reviewer AS (PARTITION BY user_id ORDER BY review_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL SELECT *, NULL, NULL, NULL, NULL FROM rows WHERE review_time IS NULL
"""

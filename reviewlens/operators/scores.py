"""Score and popularity rankings of products.

All rows count, repeated reviews included. Means shown to readers are rounded
to 5 places (``round5``) before ranking, so products equal after rounding tie
and fall back to product id order (byte order). Every ranking is a total order,
so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import round5, tie_key


def _check_k(k: int, name: str = "k") -> None:
    if k < 0:
        raise ValueError(f"{name} must not be negative, got {k}")


def average_score(reviews: DataFrame) -> DataFrame:
    """One row: the mean score over all reviews, rounded; 0.0 for no rows."""
    return reviews.agg(F.coalesce(round5(F.avg("score")), F.lit(0.0)).alias("avg_score"))


def product_average_score(reviews: DataFrame, fragment: str, exact: bool = False) -> DataFrame:
    """Pooled mean score of the reviews whose product id contains ``fragment``.

    With ``exact=True`` the id must equal ``fragment``. One row; 0.0 if nothing matches.
    """
    pid = F.col("product_id")
    match = (pid == F.lit(fragment)) if exact else pid.contains(F.lit(fragment))
    return average_score(reviews.where(match))


def product_means(reviews: DataFrame) -> DataFrame:
    """Per product: number of rows and unrounded mean score.

    The product rankings below are all read off this one aggregate, so a job
    answering several of them can compute it once.
    """
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("avg_score"))


def top_by_average(means: DataFrame, k: int) -> DataFrame:
    """From ``product_means``: the k best rounded means, ties by product id."""
    _check_k(k)
    rounded = means.select("product_id", round5("avg_score").alias("avg_score"))
    return rounded.orderBy(F.desc_nulls_last("avg_score"), F.asc("product_id")).limit(k)


def top_by_count(means: DataFrame, k: int) -> DataFrame:
    """From ``product_means``: the k products with the most rows, ties by product id."""
    _check_k(k)
    return (means.select("product_id", "review_count")
            .orderBy(F.desc("review_count"), F.asc("product_id")).limit(k))


def top_products_by_average(reviews: DataFrame, k: int) -> DataFrame:
    """The k products with the best rounded mean score, ties by product id."""
    return top_by_average(product_means(reviews), k)


def best_product(reviews: DataFrame) -> DataFrame:
    """The product with the best rounded mean score; no row for no reviews."""
    return top_products_by_average(reviews, 1)


def top_products_by_review_count(reviews: DataFrame, k: int) -> DataFrame:
    """The k products with the most review rows, ties by product id."""
    return top_by_count(product_means(reviews), k)


def most_reviewed_product(reviews: DataFrame) -> DataFrame:
    """The product with the most review rows; no row for no reviews."""
    return top_products_by_review_count(reviews, 1)


def _best_by_mean(stats: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, the product of highest mean (equal to 10 places ties), then smallest id.

    A min over a struct is a mergeable aggregate, so each partition sends one
    candidate per group to the final stage instead of sorting all products.
    """
    best = F.min(F.struct(
        (-tie_key("avg_score")).alias("neg_mean"), F.col("product_id"), F.col("avg_score")
    )).alias("best")
    agg = stats.groupBy(*group_cols).agg(best) if group_cols else stats.agg(best)
    return agg.where(F.col("best").isNotNull()).select(
        *group_cols, F.col("best.product_id").alias("product_id"),
        F.col("best.avg_score").alias("avg_score"))


def best_with_min_reviews(means: DataFrame, n: int) -> DataFrame:
    """From ``product_means``: among products with at least ``n`` rows, the best unrounded mean."""
    _check_k(n, "n")
    return _best_by_mean(means.where((F.col("review_count") >= n) & F.col("avg_score").isNotNull()))


def best_product_with_min_reviews(reviews: DataFrame, n: int) -> DataFrame:
    """Among products with at least ``n`` review rows, the one of highest unrounded mean."""
    return best_with_min_reviews(product_means(reviews), n)


def best_product_min_reviews_sweep(reviews: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """``best_product_with_min_reviews`` for several thresholds in one pass.

    Each product is tagged with the thresholds it meets, then one grouped
    aggregate picks the best product per threshold.
    """
    for n in thresholds:
        _check_k(n, "n")
    levels = F.array(*[F.lit(int(n)) for n in thresholds])
    stats = product_means(reviews).where(F.col("avg_score").isNotNull())
    tagged = stats.withColumn(
        "min_reviews", F.explode(F.filter(levels, lambda n: F.col("review_count") >= n)))
    return _best_by_mean(tagged, ["min_reviews"]).select(
        F.col("min_reviews").cast("int"), "product_id", "avg_score")


def product_count(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct product ids (as exact strings)."""
    return reviews.agg(F.count_distinct("product_id").alias("product_count"))


def user_count(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct reviewer ids; the anonymous id counts once."""
    return reviews.agg(F.count_distinct("user_id").alias("user_count"))


def product_score_summary(reviews: DataFrame) -> DataFrame:
    """Per product: review rows, distinct reviewers and unrounded mean score."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.avg("score").alias("avg_score"))


def user_activity_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewer: review rows, distinct products and mean score given."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.avg("score").alias("avg_score"))


def repeated_review_rows(reviews: DataFrame) -> DataFrame:
    """Groups of reviews identical in all eight fields that occur more than once."""
    cols = ["product_id", "user_id", "profile_name", "helpfulness",
            "score", "review_time", "summary", "review_text"]
    return (reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


# The same results as SQL statements (DuckDB dialect) over views named like the tables,
# checked by the tests.
ROUND5_SQL = "CAST(printf('%.5f', {x}) AS DOUBLE)"

AVERAGE_SCORE_SQL = """
SELECT COALESCE(CAST(printf('%.5f', avg(score)) AS DOUBLE), 0.0) AS avg_score FROM reviews
"""

PRODUCT_AVERAGE_SCORE_SQL = """
SELECT COALESCE(CAST(printf('%.5f', avg(score)) AS DOUBLE), 0.0) AS avg_score
FROM reviews WHERE contains(product_id, '{fragment}')
"""

PRODUCT_AVERAGE_SCORE_EXACT_SQL = """
SELECT COALESCE(CAST(printf('%.5f', avg(score)) AS DOUBLE), 0.0) AS avg_score
FROM reviews WHERE product_id = '{product}'
"""

TOP_PRODUCTS_BY_AVERAGE_SQL = """
SELECT product_id, CAST(printf('%.5f', avg(score)) AS DOUBLE) AS avg_score
FROM reviews GROUP BY product_id
ORDER BY avg_score DESC NULLS LAST, product_id LIMIT {k}
"""

TOP_PRODUCTS_BY_REVIEW_COUNT_SQL = """
SELECT product_id, count(*) AS review_count FROM reviews GROUP BY product_id
ORDER BY review_count DESC, product_id LIMIT {k}
"""

BEST_PRODUCT_WITH_MIN_REVIEWS_SQL = """
SELECT product_id, avg_score FROM (
  SELECT product_id, count(*) AS n, avg(score) AS avg_score FROM reviews GROUP BY product_id)
WHERE n >= {n} AND avg_score IS NOT NULL
ORDER BY round(avg_score, 10) DESC, product_id LIMIT 1
"""

BEST_PRODUCT_MIN_REVIEWS_SWEEP_SQL = """
WITH stats AS (SELECT product_id, count(*) AS n, avg(score) AS avg_score
               FROM reviews GROUP BY product_id),
levels AS (SELECT unnest([{levels}]) AS min_reviews),
ranked AS (
  SELECT CAST(min_reviews AS INTEGER) AS min_reviews, product_id, avg_score,
         row_number() OVER (PARTITION BY min_reviews
                            ORDER BY round(avg_score, 10) DESC, product_id) AS rn
  FROM levels JOIN stats ON stats.n >= levels.min_reviews
  WHERE avg_score IS NOT NULL)
SELECT min_reviews, product_id, avg_score FROM ranked WHERE rn = 1
"""

PRODUCT_COUNT_SQL = "SELECT count(DISTINCT product_id) AS product_count FROM reviews"
USER_COUNT_SQL = "SELECT count(DISTINCT user_id) AS user_count FROM reviews"

PRODUCT_SCORE_SUMMARY_SQL = """
SELECT product_id, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       avg(score) AS avg_score
FROM reviews GROUP BY product_id
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       avg(score) AS avg_score
FROM reviews GROUP BY user_id
"""

REPEATED_REVIEW_ROWS_SQL = """
SELECT product_id, user_id, profile_name, helpfulness, score, review_time, summary,
       review_text, count(*) AS copies
FROM reviews
GROUP BY ALL HAVING count(*) > 1
"""


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per calendar month (UTC) of review_time: review rows, distinct products and mean score.

    Rows without a review_time are left out. Months are ``yyyy-MM`` strings.
    """
    # Calendar day from the epoch seconds directly, so the session time zone plays no part.
    day = F.date_from_unix_date(F.floor(F.col("review_time") / F.lit(86400)).cast("int"))
    month = F.date_format(day, "yyyy-MM")
    return (reviews.where(F.col("review_time").isNotNull()).groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.count_distinct("product_id").alias("product_count"),
                 F.avg("score").alias("avg_score")))


MONTHLY_REVIEW_VOLUME_SQL = """
SELECT strftime(to_timestamp(review_time) AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS review_count, count(DISTINCT product_id) AS product_count,
       avg(score) AS avg_score
FROM reviews WHERE review_time IS NOT NULL GROUP BY 1
"""

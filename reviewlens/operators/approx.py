"""Approximate answers with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard error, well inside a 5% bound.
* Heavy-hitter words come from Spark's ``approx_top_k`` sketch. Each task counts
  words in a table of bounded size and the tables are merged, so what travels
  does not grow with the texts or their vocabulary.
* Per-product review counts are exact: listing every product already needs
  one grouped shuffle by product, which is all an exact count costs, so a
  sketch would add error without saving work.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import words

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Heavy-hitter bounds: every word above SUPPORT * N is reported, none below
# FLOOR * N, and each estimate is within EPS * N of the true count.
SUPPORT = 0.002
FLOOR = 0.001
EPS = 0.0005
# A sketch that tracks n words errs by at most this share of all words, divided by n.
SKETCH_ERROR = 3.5


def approx_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("double").alias(alias))


def heavy_hitter_words(reviews: DataFrame, eps: float = EPS, support: float = SUPPORT,
                       floor: float = FLOOR) -> DataFrame:
    """(word, occurrences_estimate) for the frequent words of all review texts."""
    if not (0 < eps and floor < support and eps <= (support - floor) / 2):
        raise ValueError("need 0 < eps <= (support - floor) / 2")
    # No more than 1 / (floor - eps) words can reach the floor by their estimates.
    most, tracked = math.ceil(1 / (floor - eps)), math.ceil(SKETCH_ERROR / eps)
    found = reviews.select(F.explode(words("review_text")).alias("word")).agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(max(most, tracked))).alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= (floor + support) / 2 * F.col("n"))
            .select(F.col("item").alias("word"), F.col("count").alias("occurrences_estimate")))


def product_review_counts(reviews: DataFrame) -> DataFrame:
    """(product_id, review_count_estimate): exact per-product row counts."""
    return reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count_estimate"))

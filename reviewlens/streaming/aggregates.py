"""Review aggregates kept current as reviews stream in.

Each function turns a streaming review DataFrame into the running aggregate
of one key (its update stream) and, for reading, into the final table. The
state holds one small row per key: counts and sums, never lists of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import helpful_votes, total_votes, words


def product_score_updates(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"))


def product_scores(latest: DataFrame) -> DataFrame:
    return latest.select("product_id", "review_count",
                         F.try_divide("score_sum", "scored").alias("avg_score"))


PRODUCT_SCORE_STATE = "product_id string, review_count bigint, score_sum double, scored bigint"


def word_count_updates(reviews: DataFrame) -> DataFrame:
    return (reviews.select(F.explode(words("review_text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_counts(latest: DataFrame) -> DataFrame:
    return latest.select("word", "occurrences")


WORD_COUNT_STATE = "word string, occurrences bigint"


def helpful_user_updates(reviews: DataFrame) -> DataFrame:
    votes = reviews.select("user_id", helpful_votes("helpfulness").alias("h"),
                           total_votes("helpfulness").alias("t"))
    counted = votes.where(F.col("h").isNotNull() & F.col("t").isNotNull() & (F.col("t") != 0))
    return counted.groupBy("user_id").agg(F.sum("h").alias("helpful_votes"),
                                          F.sum("t").alias("total_votes"))


def helpful_users(latest: DataFrame) -> DataFrame:
    return latest.select("user_id", "helpful_votes", "total_votes",
                         F.try_divide("helpful_votes", "total_votes").alias("helpfulness"))


HELPFUL_USER_STATE = "user_id string, helpful_votes double, total_votes double"

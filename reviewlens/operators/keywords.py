"""Words that set a product's reviews apart from those of other products."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import tie_key, words
from reviewlens.operators.words import WORDS_CTE_SQL
from reviewlens.session import materialize, settings

# Reviews whose words one task counts. A product with more of them is counted by many tasks.
TASK_REVIEWS = 10_000
# The longest list of products or words that is sent to every task.
LISTED = 100_000


def _review_counts(texts: DataFrame) -> DataFrame:
    """Reviews with each word, per product."""
    return (texts.select("product_id", F.explode(F.array_distinct(words("review_text"))).alias("word"))
            .groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("review_count")))


def product_keywords(reviews: DataFrame, k: int) -> DataFrame:
    """Per product, its k words of greatest weight: reviews with the word x ln((N + 1) / (products with it + 1)).

    N is the number of products. Weights equal to 10 places tie and go by word.
    Texts move to their product before they are split, because they are smaller
    than their words. The number of tasks follows the number of reviews, so that
    none holds more words when there are more reviews. Most rows are of common
    words, which are weighed where they lie; only rows of the others move.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    spark = reviews.sparkSession
    n, total = reviews.agg(F.count_distinct("product_id"), F.count(F.lit(1))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / TASK_REVIEWS))
    texts = reviews.select("product_id", "review_text").where(F.col("review_text").isNotNull())
    busy = F.broadcast(reviews.groupBy("product_id").count().where(F.col("count") > max(TASK_REVIEWS, total / LISTED)))
    counts = materialize(
        _review_counts(texts.join(busy, "product_id", "left_anti").repartition(tasks, "product_id"))
        .unionByName(_review_counts(texts.join(busy, "product_id", "left_semi"))), "product-words")
    spread = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("product_count")), "words")
    common = F.broadcast(spread.where(F.col("product_count") > counts.count() / LISTED))
    weighed = counts.join(common, "word").unionByName(counts.join(common, "word", "left_anti").join(spread, "word"))
    weight = F.col("review_count") * F.log(F.lit(n + 1) / (F.col("product_count") + 1))
    order = Window.partitionBy("product_id").orderBy(F.desc("_key"), F.asc("word"))
    ranked = (weighed.withColumn("weight", weight).withColumn("_key", tie_key("weight"))
              .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
              .select("product_id", "position", "word", "review_count", "product_count", "weight"))
    # Small splits: a task ranks the words of one file, not of as many files as a default split takes.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        return materialize(ranked, "product-keywords")


# The same result as an SQL statement (DuckDB dialect), checked by the tests.
PRODUCT_KEYWORDS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS row_no, * FROM reviews),
""" + WORDS_CTE_SQL.format(keep="row_no, product_id,", source="numbered") + """,
counts AS (SELECT product_id, word, count(DISTINCT row_no) AS review_count FROM words GROUP BY product_id, word),
spread AS (SELECT word, count(*) AS product_count FROM counts GROUP BY word),
weighed AS (
  SELECT *, review_count * ln(((SELECT count(DISTINCT product_id) FROM reviews) + 1) / (product_count + 1)) AS weight
  FROM counts JOIN spread USING (word)),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY round(weight, 10) DESC, word) AS INTEGER) AS position
  FROM weighed)
SELECT product_id, position, word, review_count, product_count, weight FROM placed WHERE position <= {k}
"""

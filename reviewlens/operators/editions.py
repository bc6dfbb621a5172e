"""Scores of films whose editions are sold under several product ids.

A review that stands word for word under two products marks them as editions
of one film. Editions of editions belong to the same film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.components import connected_components
from reviewlens.session import materialize
from reviewlens.sources.tables import REVIEW_COLUMNS


def film_scores(reviews: DataFrame) -> DataFrame:
    """One row per film: film_id (its smallest product id), product_count, review_count, avg_score.

    Reviews are equal if all columns but the product id are, nulls included; a
    film counts each of them once. Texts are reduced to a digest where they are
    read, so no shuffle moves them. All copies of a review lie in one film,
    which is why counting them under their smallest product id is enough.
    """
    content = F.to_json(F.struct(*[c for c in REVIEW_COLUMNS if c != "product_id"]))
    stored = materialize(
        reviews.select("product_id", "score", F.unhex(F.sha2(content, 256)).alias("review")).distinct(),
        "film-reviews")
    distinct = stored.groupBy("review").agg(
        F.min("product_id").alias("_first"), F.max("product_id").alias("_last"), F.min("score").alias("score"))
    shared = distinct.where(F.col("_first") != F.col("_last")).select("review", "_first")
    links = stored.join(shared, "review").select(F.col("product_id").alias("src"), F.col("_first").alias("dst"))
    films = connected_components(links, "films")

    counted = distinct.groupBy(F.col("_first").alias("product_id")).agg(
        F.count(F.lit(1)).alias("_reviews"), F.count("score").alias("_scored"), F.sum("score").alias("_total"))
    return (stored.select("product_id").distinct()
            .join(counted, "product_id", "left")
            .join(films, F.col("product_id") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "product_id").alias("film_id"))
            .agg(F.count(F.lit(1)).alias("product_count"), F.sum("_reviews").alias("review_count"),
                 F.try_divide(F.sum("_total"), F.sum("_scored")).alias("avg_score")))


# The same result as a SQL statement (DuckDB dialect), checked by the tests.
FILM_SCORES_SQL = """
WITH RECURSIVE
marked AS (
  SELECT *, min(product_id) OVER (PARTITION BY user_id, profile_name, helpfulness, score, review_time,
                                               summary, review_text) AS first_id FROM reviews),
links AS (SELECT product_id AS a, first_id AS b FROM marked UNION SELECT first_id, product_id FROM marked),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
film AS (SELECT a AS product_id, min(b) AS film_id FROM reach GROUP BY a),
content AS (SELECT DISTINCT first_id, user_id, profile_name, helpfulness, score, review_time, summary, review_text
            FROM marked),
counted AS (SELECT film_id, count(*) AS review_count, avg(score) AS avg_score
            FROM content JOIN film ON first_id = product_id GROUP BY film_id)
SELECT film_id, p.product_count, review_count, avg_score
FROM counted JOIN (SELECT film_id, count(*) AS product_count FROM film GROUP BY film_id) p USING (film_id)
"""

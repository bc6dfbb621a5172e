"""Product scores corrected for harsh and generous reviewers and for few reviews.

With m the mean of all scores, every reviewer u has an offset a(u) and every
product p an offset b(p), chosen to make

    sum over rows of (score - m - a(u) - b(p))^2  +  WEIGHT * (sum of a(u)^2 + sum of b(p)^2)

smallest. A product's fair score is m + b(p).

Given the b(p), the best a(u) is a plain mean per reviewer, which leaves one
system of linear equations over products, S b = c. It is solved by conjugate
gradients: each round sends one number per product to its reviewers and back,
over rows that were first added up per reviewer and product. S is at least
WEIGHT times the identity, so c - S b is at least WEIGHT times as long as the
error of b, and the rounds stop by that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize

WEIGHT = 5.0
# Largest error of a fair score.
TOLERANCE = 1e-7


def _through_reviewers(pairs: DataFrame, values: DataFrame, weight: float) -> DataFrame:
    """(product_id, back): ``values`` averaged per reviewer, then summed over each product's rows.

    ``values`` has user_id, n and value, one row per reviewer and product.
    """
    users = values.groupBy("user_id").agg((F.sum("value") / (F.sum("n") + weight)).alias("_mean"))
    return pairs.join(users, "user_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("_mean")).alias("back"))


def product_offsets(reviews: DataFrame, mean: float, weight: float = WEIGHT,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """(product_id, offset): b(p) of every product with a scored review by a named reviewer."""
    named = reviews.where("user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL")
    pairs = materialize(named.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score") - mean).alias("value")), "scored-pairs")
    own = pairs.groupBy("product_id").agg((F.sum("n") + weight).alias("d"), F.sum("value").alias("own"))
    rest = F.col("own") - F.col("back")
    state = materialize(own.join(_through_reviewers(pairs, pairs, weight), "product_id").select(
        "product_id", "d", F.lit(0.0).alias("offset"), rest.alias("rest"), (rest / F.col("d")).alias("step")), "product-offsets")

    def lengths(rest):
        return F.sqrt(F.sum(rest * rest)), F.sum(rest * rest / F.col("d"))

    error, scaled = state.agg(*lengths(F.col("rest"))).first()
    while error and error > weight * tolerance:
        sent = pairs.join(state.select("product_id", "step"), "product_id").select(
            "user_id", "n", (F.col("n") * F.col("step")).alias("value"))
        state = materialize(state.join(_through_reviewers(pairs, sent, weight), "product_id").withColumn(
            "image", F.col("d") * F.col("step") - F.col("back")).drop("back"), "product-offsets")
        along = scaled / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        rest = F.col("rest") - along * F.col("image")
        before = scaled
        error, scaled = state.agg(*lengths(rest)).first()
        state = state.select("product_id", "d", (F.col("offset") + along * F.col("step")).alias("offset"), rest.alias("rest"),
                             (rest / F.col("d") + scaled / before * F.col("step")).alias("step"))
    return state.select("product_id", "offset")


def fair_product_scores(reviews: DataFrame, weight: float = WEIGHT) -> DataFrame:
    """Per product: review_count, unrounded avg_score and fair_score.

    All rows count, repeats included. A product without a scored review gets the
    overall mean as its fair score.
    """
    mean = reviews.agg(F.avg("score")).first()[0]
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("avg_score"))
    if mean is None:
        return counts.withColumn("fair_score", F.lit(None).cast("double"))
    return counts.join(product_offsets(reviews, mean, weight), "product_id", "left").select(
        "product_id", "review_count", "avg_score", (F.lit(mean) + F.coalesce("offset", F.lit(0.0))).alias("fair_score"))

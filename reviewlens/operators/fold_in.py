"""Recommendations for reviewers who appeared after the factor model was trained.

The model stays as it is. A new reviewer's vector x is the one that fits their
first reviews best, given the products' vectors y:

    sum over their n reviews of (score - x.y)^2  +  reg * n * |x|^2   is smallest.

The sums that this needs are added up by Spark, one row per reviewer however
many reviews they wrote; the small systems are then solved in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.recommend import REGULARIZATION, TOP_N, FactorModel, best_products, reviewed_pairs
from reviewlens.session import materialize


def first_reviews(reviews: DataFrame, later: DataFrame) -> DataFrame:
    """The later reviews of known products by reviewers who have none in ``reviews``."""
    return (later.select("user_id", "product_id", "score")
            .join(reviews.select("product_id").distinct(), "product_id", "left_semi")
            .join(reviews.select("user_id").distinct(), "user_id", "left_anti"))


def new_user_factors(model: FactorModel, rated: DataFrame, reg: float = REGULARIZATION) -> DataFrame:
    """(user_id, uf) of every reviewer in ``rated``, whose products the model must know."""
    rank = model.model.rank
    upper = np.triu_indices(rank)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(1).to_numpy().astype(float)
            left = np.zeros((len(n), rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = (
                batch.column(2).flatten().to_numpy().reshape(len(n), -1))
            left += reg * n[:, None, None] * np.eye(rank)
            right = batch.column(3).flatten().to_numpy().reshape(len(n), rank, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(np.linalg.solve(left, right)[:, :, 0]), pa.list_(pa.float64()))],
                names=["user_id", "uf"])

    y = [F.get("pf", F.lit(i)).cast("double") for i in range(rank)]
    sums = rated.join(model.product_factors().select("product_id", "pf"), "product_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(y[i] * y[j]) for i, j in zip(*upper, strict=True)]).alias("squares"),
        F.array(*[F.sum(F.col("score") * v) for v in y]).alias("scores"))
    return sums.mapInArrow(solve, "user_id string, uf array<double>")


def recommend_new_reviewers(model: FactorModel, reviews: DataFrame, later: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n best products per new reviewer, none that they reviewed: user_id, position, product_id, prediction."""
    rated = materialize(first_reviews(reviews, later).where(F.col("score").isNotNull()), "first-reviews")
    users = materialize(new_user_factors(model, rated), "new-user-factors")
    return best_products(users, model.product_factors(), reviewed_pairs(rated), n)

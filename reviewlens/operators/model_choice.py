"""Choosing the factor model's rank and regularisation by its error on later reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.recommend import build_ratings, fit_factors, index_ids
from reviewlens.session import materialize

SETTINGS = tuple((rank, reg) for rank in (5, 10, 20) for reg in (0.01, 0.1))
COLUMNS = ("rank int, regularisation double, judged_rows bigint, rmse double, baseline_rmse double, "
           "chosen boolean")


def choose_factor_model(train: DataFrame, later: DataFrame, path: str,
                        settings: Sequence[tuple[int, float]] = SETTINGS) -> DataFrame:
    """Train one model per (rank, regularisation), judge each on ``later``, save the best under ``path``.

    Judged are the later reviews whose user and product both occur in ``train``.
    One row per setting: its root mean squared error, and that of always
    answering the mean training score. Equal errors go to the smaller rank, then
    the smaller regularisation. Without judged rows the errors are null, nothing
    is chosen and nothing saved. The models share one indexed copy of the
    ratings, and only the best one so far is kept.
    """
    users, products = index_ids(train)
    ratings = materialize(build_ratings(train, users, products), "ratings")
    judged = materialize(build_ratings(later, users, products), "judged-reviews")
    mean = ratings.agg(F.avg("score")).first()[0]

    def error(prediction):
        return F.sqrt(F.avg(F.pow(F.col("score") - prediction, F.lit(2.0))))

    count, baseline = judged.agg(F.count(F.lit(1)), error(F.lit(mean))).first()
    found, best, best_model = [], None, None
    for rank, reg in sorted(settings):
        rmse = None
        if count:
            model = fit_factors(ratings, users, products, rank=rank, reg=reg)
            rmse = model.model.transform(judged).agg(error(F.col("prediction").cast("double"))).first()[0]
            if best is None or rmse < best[0]:
                best, best_model = (rmse, rank, reg), model
        found.append((rank, reg, rmse))
    if best_model is not None:
        best_model.save(path)
    return train.sparkSession.createDataFrame(
        [(rank, reg, count, rmse, baseline, best is not None and best[1:] == (rank, reg))
         for rank, reg, rmse in found], COLUMNS)

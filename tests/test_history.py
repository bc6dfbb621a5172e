"""Earlier reviews of each review's product and reviewer."""

from __future__ import annotations

from reviewlens.operators.history import review_history_features
from tests.conftest import spark_rows

SCHEMA = "product_id string, user_id string, score double, review_time bigint"


def test_only_earlier_rows_count(spark):
    # Made-up rows: equal times, a repeated row, a missing time and a gap of several blocks.
    reviews = spark.createDataFrame(
        [("P", "U", 1.0, 10), ("P", "U", 1.0, 10), ("P", "V", 4.0, 11), ("P", "V", 5.0, None)], SCHEMA)
    later = spark.createDataFrame([("P", "U", 3.0, 10 ** 9), ("Q", "U", 2.0, -5)], SCHEMA)
    got = {tuple(r[1:5]): tuple(r[5:]) for r in spark_rows(review_history_features(reviews, later))}
    assert got == {
        ("P", "U", 1.0, 10): (0, None, 1, 2.0),
        ("P", "V", 4.0, 11): (2, 1.0, 0, None),
        ("P", "V", 5.0, None): (None, None, None, None),
        ("P", "U", 3.0, 10 ** 9): (3, 2.0, 3, 4 / 3),
        ("Q", "U", 2.0, -5): (0, None, 0, None),
    }
    assert review_history_features(reviews, later).count() == 6
    assert review_history_features(reviews.limit(0), later.limit(0)).count() == 0

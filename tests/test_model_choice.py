"""Choosing a factor model by its error on later reviews."""

from __future__ import annotations

import math
from reviewlens.operators.model_choice import choose_factor_model
from reviewlens.sources.tables import read_reviews


def test_nothing_is_chosen_without_later_reviews(spark, sf001, tmp_path):
    train = read_reviews(spark, sf001)
    found = choose_factor_model(train, train.limit(0), str(tmp_path / "model"), settings=[(3, 0.1)]).collect()
    assert [tuple(r) for r in found] == [(3, 0.1, 0, None, None, False)]
    assert not (tmp_path / "model").exists()

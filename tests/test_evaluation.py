"""Training-mean ranking evaluation against DuckDB and hand-made rankings."""

from __future__ import annotations

import pytest


def test_count_before_small_blocks_equals_plain(spark):
    from reviewlens.operators.ranking import count_before
    rows = spark.createDataFrame(
        [("u", i, i % 2, 1 - i % 2) for i in range(1, 40)] + [("v", 5, 1, 0), ("v", 7, 0, 1)],
        "g string, o long, a int, b int")
    small = {(r.g, r.o): (r.before_a, r.before_b) for r in count_before(rows, "g", "o", ["a", "b"], block=3).collect()}
    large = {(r.g, r.o): (r.before_a, r.before_b) for r in count_before(rows, "g", "o", ["a", "b"], block=1000).collect()}
    assert small == large
    assert small[("u", 10)] == (5, 4)
    assert small[("v", 7)] == (1, 0)

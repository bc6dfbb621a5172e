"""Hard negatives against a plain calculation over rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm import hard_negatives


def plain(rows, anchors):
    out = set()
    for a, label, vector in anchors:
        scored = sorted((-int(np.dot(v, vector)), i, other) for i, other, v in rows if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:hard_negatives.POSITIVES]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out |= {(a, p, rank, n, -score, -s)
                    for rank, (s, n, _) in enumerate(near[:hard_negatives.NEGATIVES], 1)}
    return out


def test_many_blocks_and_batches_agree_with_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    rng = np.random.default_rng(4)
    # Small numbers give many equal scores; a third of all rows are copies of one.
    vectors = rng.integers(-3, 9, (300, 11))
    vectors[::3] = vectors[0]
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1] * 11), (901, 1, None), (902, 1, [1, None]), (None, 1, [1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    got = hard_negatives.mine_hard_negatives(df.selectExpr("*", "1 AS rank"), df.where("vec_id % 9 = 0")).collect()
    expected = plain(rows, [r for r in rows if r[0] % 9 == 0])
    assert len(got) == len(expected) > 300
    assert {tuple(r) for r in got} == expected


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, 1, [5]), (2, 1, [4]), (3, 2, [1 << 30])], "vec_id long, label int, vector array<long>")
    small = df.where("vec_id < 3")
    assert hard_negatives.mine_hard_negatives(small, small).count() == 0
    assert hard_negatives.mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.mine_hard_negatives(df, df)

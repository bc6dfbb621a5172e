"""Near-duplicate classes against a comparison of all pairs, over texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from reviewlens.llm import near_duplicates


def family(rng, size, most_edits, length=150):
    """Copies of one text, each with some words replaced."""
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(length)]
    for _ in range(size):
        words = base[:]
        for at in rng.sample(range(length), rng.randint(0, most_edits)):
            words[at] = f"e{rng.randrange(10 ** 6)}"
        yield " ".join(words)


def test_links_of_a_large_family_are_found(spark):
    rng = random.Random(8)
    texts = [*family(rng, 400, 9), *family(rng, 40, 8), *family(rng, 60, 0, 30)]
    texts += [" ".join(f"x{rng.randrange(10 ** 6)}" for _ in range(80)) for _ in range(200)]
    # One passage that many other documents share.
    texts += [t + " " + "this passage is found in many places " * 4 for t in texts[-100:]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(df).collect()}
    idf = near_duplicates.shingle_weights(df)
    shared, totals = near_duplicates.shared_weights(texts, idf)
    similar = np.triu(shared >= near_duplicates.SIMILARITY * (totals[:, None] + totals - shared), 1)
    pairs = np.argwhere(similar)
    assert len(pairs) > 5_000
    assert np.mean([classes[a] == classes[b] for a, b in pairs]) > 0.995
    # Nobody is in a class without a link of their own.
    linked = set(pairs.ravel().tolist())
    assert all(classes[d] == d for d in classes if d not in linked)
    assert len({classes[d] for d in classes}) > 250


def test_families_larger_than_a_run_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "RUN_BYTES", 8 * near_duplicates.LEAST_BYTES)
    monkeypatch.setattr(near_duplicates, "RUN_MEMBERS", 16, raising=False)
    rng = random.Random(3)
    # Copies with a few edits each are less than similar to each other, but for a partner with two more edits.
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(150):
        words = base[:]
        for edits in (4, 2):
            for at in rng.sample(range(150), edits):
                words[at] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(df).collect()}
    idf = near_duplicates.shingle_weights(df)
    shared, totals = near_duplicates.shared_weights(texts, idf)
    pairs = np.argwhere(np.triu(shared >= near_duplicates.SIMILARITY * (totals[:, None] + totals - shared), 1))
    assert len(set(classes.values())) > 1
    assert [(a, b) for a, b in pairs if classes[a] != classes[b]] == []


def test_only_wanted_texts_are_moved(spark):
    docs = spark.range(-5_000, 5_000).selectExpr("id AS doc_id", "string(id) AS text")
    wanted = docs.where("doc_id % 10 = 0").select("doc_id")
    found = {r.doc_id for r in near_duplicates.possibly_in(docs, wanted.unionByName(wanted)).collect()}
    assert found >= set(range(-5_000, 5_000, 10))
    assert len(found) < 1_010
    assert near_duplicates.possibly_in(docs, wanted.limit(0)).count() == 0


def test_shared_weights_are_exact():
    idf = np.random.default_rng(1).random(near_duplicates.IDF_BUCKETS) + 1
    texts = ["a b c d e f a b c d e f a b c d e", "a b c d e f g", "h", "b c d e f a b c d e"]
    shared, totals = near_duplicates.shared_weights(texts, idf)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            (x, n), (y, m) = near_duplicates.shingles(a), near_duplicates.shingles(b)
            _, p, q = np.intersect1d(x, y, return_indices=True)
            if i != j:
                assert np.isclose(shared[i, j], (np.minimum(n[p], m[q]) * idf[near_duplicates.bucket(x[p])]).sum())
        x, n = near_duplicates.shingles(a)
        assert np.isclose(totals[i], n @ idf[near_duplicates.bucket(x)])


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, None, 2), (2, "", 3), (None, "x", 4), (3, "word " * 200_000, 5), (3, "word " * 200_000, 5)],
                               "doc_id long, text string, _kept int")
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r._kept) for r in kept.collect()) == [(0, 4), (1, 2), (3, 5)]
    assert near_duplicates.duplicate_classes(df.limit(0)).count() == 0


def test_workers_need_little_memory_at_once(spark, monkeypatch):
    tracemalloc.start()
    near_duplicates.draws.__wrapped__()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20
    setting, found = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)
    monkeypatch.setattr(near_duplicates, "_duplicate_classes", lambda docs: found.append(int(spark.conf.get(setting))))
    near_duplicates.duplicate_classes(spark.createDataFrame([(1, "a text")], "doc_id long, text string"))
    assert found == [near_duplicates.TEXTS_AT_ONCE]
    assert spark.conf.get(setting) == before

"""Products with overlapping reviewers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.graph import BLOCK_NODES, PAIRS_AT_ONCE, reviewer_pairs
from reviewlens.operators.ranking import dense_index, global_positions
from reviewlens.session import materialize


def _most_alike(rows: pa.Table, blocks: int, n: int) -> pa.Table:
    """For each product of one block, the ``n`` of another block (or its own) that are most alike."""
    user, node, size = (rows[c].to_numpy() for c in ("user", "node", "size"))
    own, a, b = rows["own"].to_numpy(), rows["a"][0].as_py(), rows["b"][0].as_py()
    left, right = np.flatnonzero(own), np.flatnonzero(~own)
    left, right = left[np.argsort(node[left], kind="stable")], right[np.argsort(user[right], kind="stable")]
    mine, other = node[left] // blocks, node[right].astype(np.int64) // blocks
    first = np.searchsorted(user[right], user[left], "left")
    shared = np.searchsorted(user[right], user[left], "right") - first
    width = int(other.max()) + 1 if len(other) else 1
    height = int(mine.max()) + 1 if len(mine) else 0
    sizes, other_sizes = np.zeros(height, np.int64), np.zeros(width, np.int64)
    sizes[mine], other_sizes[other] = size[left], size[right]
    step = max(1, PAIRS_AT_ONCE // width)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, height, step):
        some = slice(*np.searchsorted(mine, [start, start + step]))
        count = shared[some]
        met = np.repeat(first[some] - np.cumsum(count) + count, count) + np.arange(count.sum())
        pair = np.repeat((mine[some].astype(np.int64) - start) * width, count) + other[met]
        top = min(step, height - start)
        common = np.bincount(pair, minlength=top * width).reshape(top, width)
        if a == b:
            common[np.arange(top), np.arange(start, start + top)] = 0
        alike = common / np.maximum(sizes[start:start + top, None] + other_sizes - common, 1)
        least = np.partition(alike, -n, axis=1)[:, -n, None] if width > n else 0.0
        at, to = np.nonzero((common > 0) & (alike >= least))
        # Equal ones lie in the order of their ids, so a stable sort keeps that order.
        order = np.lexsort((-alike[at, to], at))
        at, to = at[order], to[order]
        best = np.arange(len(at)) - np.searchsorted(at, at) < n
        at, to = at[best], to[best]
        found.append(((at + start) * blocks + a, to * blocks + b, common[at, to], alike[at, to]))
    return pa.table(dict(zip(("node", "other", "common_reviewers", "similarity"),
                             (np.concatenate(c) for c in zip(*found, strict=True)), strict=True)))


def similar_products(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products whose reviewers overlap most with each product's own.

    Similarity is the users who reviewed both over the users who reviewed
    either; equal ones go by product id. A user with very many products links
    all of them, so pairs are never listed: products are dealt to blocks, every
    two blocks meet in one task, and only the best of each product leave it.
    """
    spark = reviews.sparkSession
    pairs = reviewer_pairs(reviews)
    sizes = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("size"))
    products = materialize(global_positions(sizes, [F.col("product_id")], "product-order").select(
        "product_id", "size", (F.col("position") - 1).alias("node")), "products")
    users = dense_index(reviews, "user_id", "user-index").select(F.col("id").alias("user_id"), F.col("idx").alias("user"))
    rows = materialize(pairs.join(products, "product_id").join(users, "user_id").select("user", "node", "size"), "reviewers")
    parallel = spark.sparkContext.defaultParallelism
    blocks = max(math.ceil(math.sqrt(4 * parallel)), math.ceil(products.count() / BLOCK_NODES))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * parallel)
    block, every = F.pmod("node", F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = rows.select("*", F.lit(True).alias("own"), block.alias("a"), every.alias("b")).unionByName(
        rows.select("*", F.lit(False).alias("own"), every.alias("a"), block.alias("b")))
    # A number of tasks by the pairs to count; the rows that meet are few.
    alike = met.repartition(tasks, "a", "b").groupBy("a", "b").applyInArrow(
        lambda table: _most_alike(table, blocks, n), "node long, other long, common_reviewers long, similarity double")
    best = Window.partitionBy("node").orderBy(F.desc("similarity"), "other")
    top = alike.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    names = products.select("node", "product_id")
    others = products.select(F.col("node").alias("other"), F.col("product_id").alias("similar_product_id"))
    return top.join(names, "node").join(others, "other").select(
        "product_id", "position", "similar_product_id", "common_reviewers", "similarity")


# The same result as a SQL statement (DuckDB dialect), checked by the tests.
SIMILAR_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT product_id, user_id FROM reviews),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id),
c AS (SELECT a.product_id, b.product_id AS other, count(*) AS both_n
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL),
s AS (SELECT c.*, both_n / (x.n + y.n - both_n) AS similarity
      FROM c JOIN n x ON x.product_id = c.product_id JOIN n y ON y.product_id = c.other),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other) AS INTEGER) AS place
      FROM s)
SELECT product_id, place AS "position", other AS similar_product_id, both_n AS common_reviewers, similarity
FROM r WHERE place <= {n}
"""

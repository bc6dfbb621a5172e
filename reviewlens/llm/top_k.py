"""Exact top-k search by inner product, block by block with upper bounds.

Rows are packed into blocks of neighbouring ids. A block knows the largest and
the least value of each term (vector component), which bounds the score of all
its rows. A query visits blocks by falling bound and stops at the first whose
bound is below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table, running_totals
from reviewlens.session import materialize

SCALE = 256
K = 5
QUERY_EVERY = 50
# Rows per block, blocks per group of blocks (one task's share), queries per batch.
BLOCK, BLOCKS, QUERIES = 256, 32, 8192
RESULT = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))


def usable(vector: Column) -> Column:
    """Whether all components are numbers; a null vector is not usable."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < F.lit(float("inf")))), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; missing components at the end are 0."""
    out = np.zeros((len(column), width))
    for i, vector in enumerate(column.to_pylist()):
        out[i, :len(vector)] = vector
    return out


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """The k best rows of one group of blocks for every query, as (query, row, score)."""
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    best = [(np.empty(0), np.empty(0, np.int64)) for _ in query_ids]
    kth = np.full(len(query_ids), -np.inf)
    for step in range(len(starts)):
        chosen = order[:, step]
        open_queries = np.flatnonzero(bounds[np.arange(len(query_ids)), chosen] >= kth)
        if not len(open_queries):
            break
        for block in np.unique(chosen[open_queries]):
            mine = open_queries[chosen[open_queries] == block]
            part = slice(starts[block], starts[block] + BLOCK)
            scores = queries[mine] @ rows[part].T
            for q, found in zip(mine, scores, strict=True):
                keep = np.flatnonzero((found >= kth[q]) & (ids[part] != query_ids[q]))
                score = np.concatenate([best[q][0], found[keep]])
                row = np.concatenate([best[q][1], ids[part][keep]])
                top = np.lexsort((row, -score))[:k]
                best[q] = score[top], row[top]
                if len(top) == k:
                    kth[q] = score[top[-1]]
    return [(int(q), int(i), int(s)) for q, (score, row) in zip(query_ids, best, strict=True)
            for s, i in zip(score, row, strict=True)]


def top_k(rows: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best other rows.

    Both tables have vec_id and vector (array of whole numbers, no nulls);
    products must stay below 2**53, where doubles are exact. Equal scores rank
    by vec_id. A query with fewer than k other rows gets them all; one without
    any gets no row. Batches of queries meet groups of blocks, and each pairing
    returns at most k rows a query, so no task holds more than one group and
    one batch.
    """
    size = BLOCK * BLOCKS
    placed = materialize(running_totals(rows.select("vec_id", "vector", F.lit(1).alias("_one")), ["vec_id"],
                                        {"_row": "_one"})
                         .select("vec_id", "vector", F.floor(F.col("_row") / size).alias("group")), "blocks")
    width, groups = placed.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)),
                               F.coalesce(F.max("group"), F.lit(-1)) + 1).first()
    batch = running_totals(queries.select("vec_id", "vector", F.lit(1).alias("_one")), ["vec_id"], {"_row": "_one"})
    asked = batch.select("vec_id", "vector", F.floor(F.col("_row") / QUERIES).alias("batch"))
    batches = asked.agg(F.coalesce(F.max("batch"), F.lit(-1)) + 1).first()[0]
    # Every batch visits every group: copies of rows are dealt by (group, batch).
    both = (placed.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(max(batches - 1, 0)))))
            .select("group", "batch", F.lit(False).alias("asks"), "vec_id", "vector")
            .unionByName(asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(groups - 1, 0)))))
                         .select("group", "batch", F.lit(True).alias("asks"), "vec_id", "vector")))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        asks = np.asarray(table.column("asks").to_numpy(), dtype=bool)
        ids = table.column("vec_id").to_numpy()
        vectors = matrix(table.column("vector"), width)
        order = np.argsort(ids[~asks], kind="stable")
        found = []
        if asks.any() and not asks.all():
            found = search(ids[asks], vectors[asks], ids[~asks][order], vectors[~asks][order], k)
        return pa.table({n: pa.array([r[i] for r in found], pa.int64())
                         for i, n in enumerate(("query_id", "vec_id", "score"))})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (both.groupBy("group", "batch").applyInArrow(run, RESULT)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every embedding whose vec_id is divisible by QUERY_EVERY, among all others."""
    rows = (read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), quantised(F.col("embedding"), SCALE).alias("vector")))
    return top_k(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))

"""Hard negatives: rows of other labels that score almost as high as a positive.

Scores are exact integer inner products, found by table lookups instead of
multiplications. Each anchor gets, for every group of eight dimensions, a table
of the sums of all 256 subsets of its components. A candidate's components are
cut into bit planes, and eight bits of one plane form a byte that points into
the table. Adding the looked-up sums plane by plane, doubled in between, gives
the whole score.

Candidates are packed into blocks of bytes once and never shuffled again: they
are scored where they lie, against batches of anchors of a fixed size. A task
keeps a few rows of each anchor, whatever the number of candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import materialize

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of the positive's score.
NEAREST_PERCENT = 80
# Candidates per packed block, anchors sent to all tasks at once, anchors scored together.
BLOCK, ANCHORS, TOGETHER = 4096, 32768, 64
GROUP = 8
NONE = np.iinfo(np.int64).min
BLOCK_SCHEMA = "ids binary, labels binary, planes binary"
FOUND = "anchor_id long, wanted long, score long, vec_id long"


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components at the end are 0."""
    out = np.zeros((len(column), width), np.int64)
    sizes = pc.list_value_length(column).to_numpy()
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def bit_planes(vectors: np.ndarray, least: int, planes: int) -> np.ndarray:
    """Bytes by (plane, group of dimensions, row), the highest plane first."""
    raised = vectors - least
    return np.stack([np.packbits((raised >> p & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for p in reversed(range(planes))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of eight components by (group, subset, anchor)."""
    groups = -(-anchors.shape[1] // GROUP)
    padded = np.zeros((groups * GROUP, len(anchors)), np.int64)
    padded[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 1, len(anchors)), np.int64)
    for i in range(GROUP):
        sums = np.concatenate([sums, sums + padded[i::GROUP][:, None]], axis=1)
    return sums


def scores(planes: np.ndarray, sums: np.ndarray, least: int) -> np.ndarray:
    """Inner products by (row, anchor)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for plane in planes:
        total <<= 1
        for group, table in zip(plane, sums, strict=True):
            total += table[group]
    # Components were raised by ``least`` to make them positive.
    return total + least * sums[:, -1].sum(axis=0)


def best_rows(values: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest allowed values of each column and their ids; of equal ones the smaller ids.

    ``ids`` ascend, so one number orders rows by value and then by place.
    """
    rows = len(ids)
    order = np.where(allowed, values * rows + np.arange(rows)[::-1, None], NONE)
    top = np.partition(order, rows - min(k, rows), axis=0)[-k:]
    return np.where(top == NONE, NONE, top // rows), ids[rows - 1 - top % rows]


class Best:
    """The k best rows so far for each of several searches."""

    def __init__(self, searches: int, k: int) -> None:
        self.scores = np.full((k, searches), NONE)
        self.ids = np.zeros((k, searches), np.int64)

    def add(self, part: slice, found: tuple[np.ndarray, np.ndarray]) -> None:
        k = len(self.scores)
        values = np.concatenate([self.scores[:, part], found[0]])
        ids = np.concatenate([self.ids[:, part], found[1]])
        top = np.lexsort((ids, -values.astype(np.float64)), axis=0)[:k]
        self.scores[:, part], self.ids[:, part] = (np.take_along_axis(x, top, axis=0) for x in (values, ids))


def pack(rows: DataFrame, width: int, least: int, planes: int) -> DataFrame:
    """One row per block of about BLOCK candidates: ids, labels and bit planes as bytes.

    The blocks are dealt evenly to a few partitions per core, or more where there
    are very many.
    """
    blocks = max(1, -(-rows.count() // BLOCK))

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
        return pa.table({
            "ids": [table["vec_id"].to_numpy()[order].tobytes()],
            "labels": [table["label"].to_numpy()[order].tobytes()],
            "planes": [bit_planes(matrix(table["vector"], width)[order], least, planes).tobytes()]},
            pa.schema([(n, pa.binary()) for n in ("ids", "labels", "planes")]))

    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).applyInArrow(run, BLOCK_SCHEMA)
            .repartition(min(blocks, max(4 * cores, blocks // 64))))


def search(blocks: DataFrame, anchors: Broadcast, least: int, k: int, allowed: Callable) -> DataFrame:
    """The k best allowed rows of each search, out of every task's blocks.

    The broadcast holds ids, labels, vectors and wanted (one row per anchor, as
    many columns as searches each). ``allowed(scores, same label, wanted)`` says
    which rows a search may return.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, wanted = anchors.value
        best = [Best(len(ids), k) for _ in range(wanted.shape[1])]
        groups = -(-vectors.shape[1] // GROUP)
        for batch in batches:
            for row_ids, row_labels, planes in zip(*batch.columns, strict=True):
                row_ids = np.frombuffer(row_ids.as_py(), np.int64)
                row_labels = np.frombuffer(row_labels.as_py(), np.int64)
                planes = np.frombuffer(planes.as_py(), np.uint8).reshape(-1, groups, len(row_ids))
                for start in range(0, len(ids), TOGETHER):
                    part = slice(start, start + TOGETHER)
                    found = scores(planes, subset_sums(vectors[part]), least)
                    same = row_labels[:, None] == labels[part]
                    other = row_ids[:, None] != ids[part]
                    for i, searched in enumerate(best):
                        searched.add(part, best_rows(found, other & allowed(found, same, wanted[part, i]), row_ids, k))
        for i, searched in enumerate(best):
            place, anchor = np.nonzero(searched.scores != NONE)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": ids[anchor], "wanted": wanted[anchor, i],
                "score": searched.scores[place, anchor], "vec_id": searched.ids[place, anchor]})

    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return blocks.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def is_positive(found: np.ndarray, same: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return same


def is_hard_negative(found: np.ndarray, same: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Another label, and a score just below that of a positive (NONE: no positive)."""
    real = np.where(wanted == NONE, 0, wanted)
    return ~same & (wanted != NONE) & (found <= real) & (100 * found >= NEAREST_PERCENT * real)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables have vec_id (unique), label and vector (whole numbers). Nulls in
    any of them, or inside a vector, leave the row out; shorter vectors count as
    ending in zeros. An anchor's positives are the POSITIVES other rows of its
    label that score highest with it. For each, the NEGATIVES highest rows of
    other labels are returned whose score is at most the positive's and at least
    NEAREST_PERCENT hundredths of it. Equal scores go by vec_id. Anchors without
    positives or negatives give no row. Scores must stay below 2**48.
    """
    spark = rows.sparkSession
    rows, anchors = (
        df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        for df in (rows, anchors))
    width, least, most, reach = rows.unionByName(anchors).select(
        F.size("vector").alias("n"), F.array_min("vector").alias("lo"), F.array_max("vector").alias("hi")).agg(
        F.max("n"), F.least(F.min("lo"), F.lit(0)), F.greatest(F.max("hi"), F.lit(0)),
        F.max(F.greatest(F.abs("lo"), F.abs("hi")))).first()
    width, reach = max(1, width or 0), reach or 0
    if width * reach * reach >= 1 << 48:
        raise ValueError("vector components are too large for exact scores")
    planes = max(1, (most - least).bit_length())
    blocks = materialize(pack(rows, width, least, planes), "blocks")
    anchors = materialize(anchors.withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(
        max(1, -(-anchors.count() * 5 // (4 * ANCHORS)))))), "anchors")
    found = None
    # Each batch has about ANCHORS rows, which bounds what the driver and the tasks hold.
    for (batch,) in anchors.select("batch").distinct().orderBy("batch").collect():
        table = anchors.where(F.col("batch") == batch).toArrow()
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = matrix(table["vector"], width)
        shared = spark.sparkContext.broadcast((ids, labels, vectors, np.zeros((len(ids), 1), np.int64)))
        positives = materialize(search(blocks, shared, least, POSITIVES, is_positive).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")
        # At most POSITIVES rows an anchor.
        known = positives.select("anchor_id", "rank", "positive_score").toArrow()
        wanted = np.full((len(ids), POSITIVES), NONE)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, known["anchor_id"].to_numpy(), sorter=order)]
        wanted[at, known["rank"].to_numpy() - 1] = known["positive_score"].to_numpy()
        # Positives with equal scores share one search.
        wanted[:, 1:][wanted[:, 1:] == wanted[:, :-1]] = NONE
        shared = spark.sparkContext.broadcast((ids, labels, vectors, wanted))
        negatives = search(blocks, shared, least, NEGATIVES, is_hard_negative).select(
            "anchor_id", F.col("wanted").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
            F.col("score").alias("negative_score"))
        pairs = materialize(positives.drop("rank").join(negatives, ["anchor_id", "positive_score"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives")
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                          "positive_score long, negative_score long")
    return found

"""Distributed numbering and running counts that stay bounded under skew.

A window without ``partitionBy`` runs in one task, and a window partitioned by
a key that holds a large share of the rows (the anonymous reviewer) sends that
share to one task. The helpers here avoid both:

* ``dense_index`` and ``global_positions`` number rows across the cluster: each
  partition numbers its own rows, and only one small row per partition (its
  size) meets in a single task to form the partition offsets.
* ``count_before`` computes, within groups, how many flagged rows come earlier
  in a global order, by splitting every group into fixed-width blocks of the
  order, so no window ever holds more than one block of one group or one row
  per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import materialize


def _offsets(tagged: DataFrame) -> DataFrame:
    """Per partition: its first id and the number of rows in all earlier partitions.

    One row per partition, so the single-task window here is bounded by the
    partition count, not by the data.
    """
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", "_first",
                        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))


def _number(tagged: DataFrame, name: str) -> DataFrame:
    tagged = materialize(tagged, name)
    offsets = _offsets(tagged)
    # One row per partition: a broadcast with a bound set by the partition count.
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_part", "_mid", "_first", "_offset")


def dense_index(values: DataFrame, column: str, name: str = "index") -> DataFrame:
    """``(id, idx)``: each distinct non-null value of ``column`` gets one int in 0..n-1.

    The assignment is arbitrary but fixed once written; more than 2^31 - 1
    distinct values fail the int cast instead of wrapping.
    """
    ids = values.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    tagged = ids.select("id", F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid"))
    return _number(tagged, name).select("id", F.col("_pos").cast("int").alias("idx"))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "positions",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position``, 1-based, in the total order ``order``.

    Rows are range-partitioned on the order and sorted within each partition,
    so partition i holds the i-th slice of the order; positions are then the
    partition offset plus the row's place inside its partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumns({"_part": F.spark_partition_id(),
                                 "_mid": F.monotonically_increasing_id()})
    numbered = _number(tagged, name)
    return numbered.withColumn("position", (F.col("_pos") + 1).cast("long")).drop("_pos")


def count_before(rows: DataFrame, group: str, order: str, flags: Sequence[str],
                 block: int = 4096) -> DataFrame:
    """For every row, per flag column f, ``before_f``: the sum of f over rows of the
    same ``group`` whose ``order`` value is smaller.

    ``order`` must be integral. Each group is cut into blocks of ``block``
    consecutive order values: a per-(group, block) aggregate and a window over
    those block totals give the sum over earlier blocks, and a window inside
    one (group, block) gives the rest. Window groups hold at most one block of
    rows or one row per block, however large the group.
    """
    blk = F.floor(F.col(order) / F.lit(block))
    rows = rows.withColumn("_blk", blk)
    totals = rows.groupBy(group, "_blk").agg(*[F.sum(f).alias(f"_t_{f}") for f in flags])
    earlier_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = totals.select(group, "_blk", *[
        F.coalesce(F.sum(f"_t_{f}").over(earlier_blocks), F.lit(0)).alias(f"_p_{f}")
        for f in flags])
    earlier_rows = Window.partitionBy(group, "_blk").orderBy(F.col(order)).rangeBetween(
        Window.unboundedPreceding, -1)
    local = rows.select("*", *[
        F.coalesce(F.sum(f).over(earlier_rows), F.lit(0)).alias(f"_l_{f}") for f in flags])
    joined = local.join(prefix, [group, "_blk"])
    return joined.select(
        *[c for c in rows.columns if c != "_blk"],
        *[(F.col(f"_p_{f}") + F.col(f"_l_{f}")).alias(f"before_{f}") for f in flags])

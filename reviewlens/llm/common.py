"""Helpers shared by the corpus operators: words, tables and global running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in the whole text; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def running_totals(rows: DataFrame, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, for each (name, column) of ``sums``, the column's total over all earlier rows.

    Rows are dealt to partitions by range of ``order``. One total per partition
    gives every partition its offset, so no task sees more than its own range
    and one row per partition. Equal rows are split between partitions too: an
    arrival number breaks ties. The dealt rows are checkpointed, so that the
    totals and the offsets always describe the same partitions; callers should
    pass only the columns they need.
    """
    dealt = cut_lineage(
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_tie")
        .withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_part").agg(*[F.sum(c).alias(f"_all_{n}") for n, c in sums.items()])
               .select("_part", *[F.coalesce(F.sum(f"_all_{n}").over(earlier), F.lit(0)).alias(f"_from_{n}")
                                  for n in sums]))
    inside = (Window.partitionBy("_part").orderBy(*order, "_tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The offsets hold one row per partition, which bounds the broadcast.
    return (dealt.select("*", *[F.sum(c).over(inside).alias(f"_in_{n}") for n, c in sums.items()])
            .join(F.broadcast(offsets), "_part")
            .select(*rows.columns, *[(F.col(f"_from_{n}") + F.col(f"_in_{n}") - F.col(c)).alias(n)
                                     for n, c in sums.items()]))

"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table, running_totals

SHARDS = 40
ROW_OVERHEAD = 16


def shard_by_bytes(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2 ... within the shard).

    Rows keep the order of ``order``. The running byte total is cut at equal
    targets: a row goes to the shard in which its middle byte falls, so a shard
    differs from total / shards by less than one row at either end. Very large
    rows may leave a shard empty. Repeated rows each take their own slot; nulls
    in ``order`` sort first; an empty table gives no rows. ``size`` must not be
    null or negative. Column names starting with ``_`` are reserved.
    """
    placed = running_totals(rows.withColumn("_one", F.lit(1)), order, {"_start": size, "_row": "_one"})
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    target = max(total, 1) / shards
    middle = F.col("_start") + F.col(size) / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle / F.lit(target)), F.lit(shards - 1)).cast("int"))
    # One row per shard, which bounds the broadcast.
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, cut by UTF-8 bytes in doc_id order.

    A null text has no bytes; each row adds ``ROW_OVERHEAD`` bytes of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_bytes(rows, "size", ["doc_id", "text_crc32"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

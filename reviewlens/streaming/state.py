"""Running aggregates kept by Structured Streaming and published as versioned rows.

A streaming aggregate runs in update mode: each micro-batch emits only the
keys whose totals changed. ``foreachBatch`` writes those rows to a new,
uniquely named folder tagged with the batch id, and readers take, per key, the
row of the highest committed batch id. Writes never replace earlier folders,
a replayed batch after a restart writes the same totals again under the same
batch id, and a folder whose write did not commit is ignored. The aggregation
state itself lives in the query's checkpoint folder, so a stopped query
resumes where it left off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.plans.ingest import committed_batches


def publish_updates(sink: str):
    """A ``foreachBatch`` function writing each batch's updated rows under ``sink``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(int(batch_id)))
         .write.mode("errorifexists")
         .parquet(f"{sink}/batch={int(batch_id):012d}-{uuid.uuid4().hex}"))

    return write


def start_aggregate(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start an update-mode query that publishes changed aggregate rows to ``sink``."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish_updates(sink)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batch_id(path: str) -> int:
    return int(path.rstrip("/").rsplit("/", 1)[-1].removeprefix("batch=").split("-", 1)[0])


def _live_paths(spark: SparkSession, sink: str) -> list[str]:
    """The newest committed snapshot (if any) and the update folders after it."""
    paths = committed_batches(spark, sink)
    snapshots = [p for p in paths if "-snapshot-" in p.rsplit("/", 1)[-1]]
    if not snapshots:
        return paths
    newest = max(snapshots, key=_batch_id)
    return [newest] + [p for p in paths if p not in snapshots and _batch_id(p) > _batch_id(newest)]


def _latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame | None:
    paths = _live_paths(spark, sink)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["_batch"]])


def latest_rows(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row of the highest committed batch id (without ``_batch``)."""
    latest = _latest(spark, sink, keys)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.drop("_batch")


def compact(spark: SparkSession, sink: str, keys: list[str]) -> str | None:
    """Write the current latest row of every key as one snapshot folder.

    Readers then start from the newest snapshot and only merge the update
    folders written after it, so reading stays proportional to the number of
    keys rather than to the stream's history. Older folders are left in place.
    """
    latest = _latest(spark, sink, keys)
    if latest is None:
        return None
    newest = max(_batch_id(p) for p in _live_paths(spark, sink))
    path = f"{sink}/batch={newest:012d}-snapshot-{uuid.uuid4().hex}"
    latest.write.mode("errorifexists").parquet(path)
    return path

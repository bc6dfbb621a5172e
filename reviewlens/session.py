"""Session helpers: building a session, and the shared folder for job state.

Jobs that cut lineage, keep streaming state or record what they loaded write
under the session's checkpoint folder (``spark.checkpoint.dir``). On a cluster
that setting must name shared storage; the jobs never pick a machine-local
folder there. Only when Spark runs in local mode and nothing is configured do
we fall back to a fresh temporary folder on this machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "reviewlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming aggregates keep one row per key; RocksDB keeps that state
        # off the JVM heap and checkpoints it incrementally.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run what is inside with other settings of the session, which then return to what they were."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from the running session. If none is set and Spark runs in local
    mode, a new temporary folder is made and registered; on a cluster an unset
    folder is an error, because executors need storage they all can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/reviewlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to parquet in the shared folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the start of the job), computes the plan exactly once, and hands
    later stages real file statistics for their join choices.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)

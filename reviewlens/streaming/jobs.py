"""Streaming jobs over a folder of tables.

Each job reads its table as a file stream, runs until everything available
has been processed (``availableNow``), and returns the published result. The
same functions with a stable ``work`` folder and ``available_now=False`` keep
running as new files arrive; rerunning with the same folder resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import ingest
from reviewlens.session import work_dir
from reviewlens.sources.tables import REVIEW_LINES_SCHEMA, REVIEW_SCHEMA, read_reviews, read_stream, table_path
from reviewlens.streaming import aggregates, charts, state

# Files per micro-batch: bounds the size of each batch when a backlog is replayed.
MAX_FILES_PER_TRIGGER = 64


def review_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_stream(spark, path, REVIEW_SCHEMA, MAX_FILES_PER_TRIGGER)


def run_aggregate(spark: SparkSession, source: str, work: str, kind: str,
                  available_now: bool = True) -> DataFrame:
    """Run (or resume) one running aggregate over the review files at ``source``."""
    updates, finish, keys, schema = {
        "product_scores": (aggregates.product_score_updates, aggregates.product_scores,
                           ["product_id"], aggregates.PRODUCT_SCORE_STATE),
        "word_counts": (aggregates.word_count_updates, aggregates.word_counts,
                        ["word"], aggregates.WORD_COUNT_STATE),
        "helpful_users": (aggregates.helpful_user_updates, aggregates.helpful_users,
                          ["user_id"], aggregates.HELPFUL_USER_STATE),
    }[kind]
    query = state.start_aggregate(updates(review_stream(spark, source)), f"{work}/published",
                                  f"{work}/checkpoint", available_now=available_now)
    if not available_now:
        return query
    query.awaitTermination()
    return finish(state.latest_rows(spark, f"{work}/published", keys, schema))


def stream_product_scores(spark: SparkSession, tables: str) -> DataFrame:
    return run_aggregate(spark, table_path(tables, "reviews"), work_dir(spark, "stream-products"),
                         "product_scores")


def stream_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    return run_aggregate(spark, table_path(tables, "reviews"), work_dir(spark, "stream-words"),
                         "word_counts")


def stream_helpful_users(spark: SparkSession, tables: str) -> DataFrame:
    return run_aggregate(spark, table_path(tables, "reviews"), work_dir(spark, "stream-helpful"),
                         "helpful_users")


def run_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
               available_now: bool = True):
    """Stream delivered review lines into the store (see ``plans.ingest``).

    Each micro-batch is one ledgered load: lines already in the store, from an
    earlier batch, an earlier run or a second delivery of a file, are skipped,
    and unparsable lines go to the store's quarantine. Late reviews are kept:
    nothing is dropped by event time.
    """
    lines = read_stream(spark, source, REVIEW_LINES_SCHEMA, MAX_FILES_PER_TRIGGER)

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest.load_lines(batch, store, label=f"stream{int(batch_id):012d}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_review_stream(spark: SparkSession, tables: str) -> DataFrame:
    work = work_dir(spark, "stream-ingest")
    run_ingest(spark, table_path(tables, "review_lines"), f"{work}/store", f"{work}/checkpoint")
    return ingest.stored_reviews(spark, f"{work}/store")


def stream_monthly_charts(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most reviewed products of every month, after all review lines have arrived."""
    return charts.run_charts(spark, read_reviews(spark, tables), table_path(tables, "review_lines"),
                             work_dir(spark, "stream-charts"))

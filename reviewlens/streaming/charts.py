"""Charts of the most reviewed products of every month, kept current as review files arrive.

Each micro-batch does three things, all safe to repeat after a failure:

1. new lines go to the review store, which knows every line it holds;
2. the batch's reviews are added up per month and product, and these totals are
   written under the batch's number (a repeated batch finds its own lines in the
   store and writes the same totals; readers take one copy of each);
3. the months that the batch touched, however long ago, get a new chart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.plans import ingest
from reviewlens.sources.review_lines import REVIEWS_AFTER_LOAD_SQL
from reviewlens.sources.tables import REVIEW_LINES_SCHEMA, read_stream
from reviewlens.streaming import state

CHART_LENGTH = 10
CHART_STATE = "month date, chart array<struct<position int, product_id string, review_count bigint, avg_score double>>"
# Seconds since 1970 of the first moment of year 1 and of year 10000 (UTC).
FIRST_TIME, END_TIME = -62_135_596_800, 253_402_300_800


def month_totals(reviews: DataFrame) -> DataFrame:
    """Reviews and score sum per month (UTC, named by its first day) and product."""
    day = F.date_from_unix_date(F.floor(F.col("review_time") / F.lit(86_400)).cast("int"))
    known = (F.col("review_time") >= FIRST_TIME) & (F.col("review_time") < END_TIME)
    return reviews.where(known).groupBy(F.trunc(day, "month").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"))


def charts(totals: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """One row per month: its k most reviewed products, ties by product id."""
    sums = totals.groupBy("month", "product_id").agg(
        F.sum("n").alias("review_count"), F.try_divide(F.sum("total"), F.sum("scored")).alias("avg_score"))
    order = Window.partitionBy("month").orderBy(F.desc("review_count"), F.asc("product_id"))
    entry = F.struct("position", "product_id", "review_count", "avg_score")
    return (sums.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .groupBy("month").agg(F.sort_array(F.collect_list(entry)).alias("chart")))


def _write_totals(reviews: DataFrame, folder: str, name: str) -> None:
    month_totals(reviews).write.mode("errorifexists").parquet(f"{folder}/batch={name}-{uuid.uuid4().hex}")


def _totals(spark: SparkSession, folder: str) -> dict[str, str]:
    """The committed totals, one path for each batch."""
    return {path.rsplit("batch=", 1)[1].split("-")[0]: path for path in ingest.committed_batches(spark, folder)}


def run_charts(spark: SparkSession, reviews: DataFrame, source: str, work: str, available_now: bool = True):
    """Start or resume the charts of ``reviews`` and of the review lines arriving at ``source``.

    All state is below ``work``. Returns the running query, or with
    ``available_now`` the charts after all lines that have arrived.
    """
    store, totals, published = f"{work}/store", f"{work}/totals", f"{work}/published"
    if "start" not in _totals(spark, totals):
        _write_totals(reviews, totals, "start")
    if not ingest.committed_batches(spark, published):
        state.publish_updates(published)(charts(spark.read.parquet(_totals(spark, totals)["start"])), 0)

    def load(batch: DataFrame, batch_id: int) -> None:
        name = f"{int(batch_id):012d}"
        ingest.load_lines(batch, store, label=name)
        stored = [p for p in ingest.committed_batches(spark, f"{store}/{ingest.LOADED}") if f"batch={name}-" in p]
        _write_totals(spark.read.schema(ingest.PARSED_SCHEMA).parquet(*stored), totals, name)
        paths = _totals(spark, totals)
        touched = spark.read.parquet(paths[name]).select("month").distinct()
        changed = charts(spark.read.parquet(*paths.values()).join(touched, "month", "left_semi"))
        state.publish_updates(published)(changed, int(batch_id) + 1)

    writer = (read_stream(spark, source, REVIEW_LINES_SCHEMA).writeStream
              .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(load))
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    latest = state.latest_rows(spark, published, ["month"], CHART_STATE)
    return latest.select("month", F.inline("chart"))


# The final charts as an SQL statement (DuckDB dialect), checked by the tests.
MONTHLY_CHARTS_SQL = f"""
WITH after_load AS ({REVIEWS_AFTER_LOAD_SQL}),
counts AS (
  SELECT CAST(date_trunc('month', make_timestamp(review_time * 1000000)) AS DATE) AS month, product_id,
         count(*) AS review_count, avg(score) AS avg_score
  FROM after_load WHERE review_time >= {FIRST_TIME} AND review_time < {END_TIME} GROUP BY ALL),
placed AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY review_count DESC, product_id) AS INTEGER) AS position,
         product_id, review_count, avg_score FROM counts)
SELECT * FROM placed WHERE position <= {CHART_LENGTH}
"""

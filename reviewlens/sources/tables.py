"""Fixed schemas and readers for the tables the jobs work on.

Tables are parquet, one per name, in a folder: ``<folder>/<name>.parquet``.
Reading with a declared schema skips inference, and Spark prunes the columns
each query does not use straight at the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "product_id", "user_id", "profile_name", "helpfulness",
    "score", "review_time", "summary", "review_text",
]

REVIEW_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("profile_name", T.StringType()),
    T.StructField("helpfulness", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("review_time", T.LongType()),
    T.StructField("summary", T.StringType()),
    T.StructField("review_text", T.StringType()),
])

REVIEW_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

REVIEW_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("requested_user", T.StringType()),
])

COMMAND_LINES_SCHEMA = T.StructType([
    T.StructField("command_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "premiere_reviews": "product_id string, user_id string, score double, review_time bigint",
    "reviews": REVIEW_SCHEMA,
    "holdout_reviews": REVIEW_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "review_requests": REVIEW_REQUESTS_SCHEMA,
    "command_lines": COMMAND_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def read_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_reviews")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int = 64) -> DataFrame:
    """A file stream over ``path``: a folder that receives new parquet files, or a
    single parquet file (streamed from its folder, filtered to its name)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)

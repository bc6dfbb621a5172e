"""Recommendation request files: lines 1-2 are an input and an output path,
every later line names one user, compared exactly (no trimming or case folding)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_USER_LINE = 3


def requested_users(requests: DataFrame) -> DataFrame:
    """(request_file, user_id) for every user line of the request files."""
    return requests.where(F.col("line_no") >= FIRST_USER_LINE).select(
        "request_file", F.col("requested_user").alias("user_id"))


def known_users(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested users that have reviews, each once; others are dropped silently."""
    names = requested_users(requests).select("user_id").distinct()
    return names.join(reviews.select("user_id").distinct(), "user_id", "left_semi")


# The same result as a SQL statement (DuckDB dialect), checked by the tests.
KNOWN_USERS_SQL = """
SELECT DISTINCT requested_user AS user_id FROM review_requests
WHERE line_no >= 3 AND requested_user IN (SELECT user_id FROM reviews)
"""

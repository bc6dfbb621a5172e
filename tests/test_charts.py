"""Monthly charts: equal to the batch answer whatever the order of arrival, across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reviewlens.session import work_dir
from reviewlens.sources.tables import read_reviews, read_table
from reviewlens.streaming import charts
from tests.conftest import duck_rows, same_rows, spark_rows


def test_late_and_repeated_lines_correct_past_months(spark, odd):
    reviews, lines = read_reviews(spark, odd), read_table(spark, odd, "review_lines")
    work = work_dir(spark, "test-charts")
    source = f"{work}/source"
    lines.where(F.col("line_no") % 2 == 1).write.parquet(source)
    first = spark_rows(charts.run_charts(spark, reviews, source, work))
    # After the restart the rest arrives, among repeats of everything.
    lines.write.mode("append").parquet(source)
    got = spark_rows(charts.run_charts(spark, reviews, source, work))
    expect = duck_rows(odd, charts.MONTHLY_CHARTS_SQL)
    assert same_rows(got, expect) and not same_rows(first, expect)

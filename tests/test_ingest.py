"""Parsing of delivered review lines, quarantine, strict mode and the load ledger."""

from __future__ import annotations

import pytest

from reviewlens.plans import jobs
from reviewlens.sources.tables import REVIEW_LINES_SCHEMA

T = "\t"
# A made-up review line in the delivered format.
GOOD = (f"product/productId: P1{T}review/userId: U1{T}review/profileName: A \"B\"{T}"
        f"review/helpfulness: 1/2{T}review/score: 4.0{T}review/time: 1175817600{T}"
        f"review/summary: Fine: ok{T}review/text: good  film<br /> review/score: 1{T}end ")


def lines_df(spark, lines, file_name="f1"):
    import datetime
    at = datetime.datetime(2013, 1, 2)
    return spark.createDataFrame([(file_name, i + 1, at, line) for i, line in enumerate(lines)],
                                 REVIEW_LINES_SCHEMA)


def test_strict_mode_names_a_bad_line(spark, sf001):
    with pytest.raises(Exception, match=r"unparsable review line .+:\d+"):
        jobs.ingest_review_files_strict(spark, sf001).collect()


def deliveries(spark, day=2):
    """Three made-up files with 1, 2 and 3 good lines, received on the given day of January 2013."""
    import datetime
    at = datetime.datetime(2013, 1, day)
    return [spark.createDataFrame([(f"f{n}", i + 1, at, GOOD.replace("P1", f"P{n}{i}")) for i in range(n)],
                                  REVIEW_LINES_SCHEMA) for n in (1, 2, 3)]

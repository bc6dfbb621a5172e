"""Numeric display rules of the review reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept when a mean or ratio is shown, and places within which
# two ranking values are treated as equal.
SHOWN_PLACES = 5
TIE_PLACES = 10


def round5(col: Column | str) -> Column:
    """Round to 5 decimals, half to even, on the exact binary value of the double.

    ``format_number`` with a pattern formats through ``java.text.DecimalFormat``,
    which rounds the exact binary value half to even: 1/64 gives 0.01562 and
    1/320 gives 0.00313. Spark's ``round``/``bround`` round the shortest decimal
    text instead and disagree on such values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("format_number", c, F.lit("0.#####")).cast("double")


def round_half_up(col: Column | str, places: int = SHOWN_PLACES) -> Column:
    """Round half up (away from zero) to ``places`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def tie_key(col: Column | str) -> Column:
    """Sort key under which values equal to 10 decimals tie."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, TIE_PLACES)

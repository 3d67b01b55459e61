"""Rounding and text form of KPI values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to `places` decimals, halves away from zero.

    The half is judged on the stored double: 1.005 is 1.00499999..., so it
    rounds to 1.0.  Scaling first and rounding the scaled double gives that.
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale)) / F.lit(scale)


def kpi_text(x: Column, places: int) -> Column:
    """Round and render a double as plain decimal text.

    No exponent; trailing zeros dropped but one digit kept after the point
    ('252.5', '0.1', '3.0').  Values with no decimal form (NaN, infinity) fall
    back to Spark's own text.
    """
    rounded = round_half_away(x.cast("double"), places)
    fixed = rounded.try_cast(f"decimal(38,{places})").cast("string")
    if places > 0:
        fixed = F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1")
        fixed = F.regexp_replace(fixed, r"\.$", ".0")
    else:
        fixed = F.concat(fixed, F.lit(".0"))
    return F.coalesce(fixed, rounded.cast("string"))

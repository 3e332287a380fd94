"""Column expressions for quote measures, time buckets and sampling keys.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Integer inputs are widened to double before multiplying:
prices reach 2**31 - 1, and a long product would overflow under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Smallest positive double step; the floor of a percentage-error denominator.
EPSILON = 2.220446049250313e-16


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def mid_price() -> Column:
    """Unweighted mean of the low and high side prices."""
    return ((as_double("avgLowPrice") + as_double("avgHighPrice")) / F.lit(2.0)).alias("price")


def margin() -> Column:
    """High side minus low side; negative when the sides are crossed."""
    return (as_double("avgHighPrice") - as_double("avgLowPrice")).alias("margin")


def total_volume() -> Column:
    """Units traded on both sides together."""
    return (as_double("highPriceVolume") + as_double("lowPriceVolume")).alias("volume")


def high_side_value() -> Column:
    """Value traded on the high side in one hour; null unless both inputs are present."""
    return as_double("avgHighPrice") * as_double("highPriceVolume")


def epoch_seconds(col: str | Column = "datetime") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)


def bucket_start(epoch: Column, anchor: Column, width_seconds: int) -> Column:
    """Start (epoch seconds) of the left-closed bucket holding ``epoch``.

    Buckets are ``width_seconds`` wide and aligned on ``anchor``, so widths that
    do not divide a day still start at the anchor rather than at the epoch.
    """
    offset = F.floor((epoch - anchor) / F.lit(float(width_seconds))).cast("long")
    return anchor + offset * F.lit(width_seconds)


def day_start(epoch: Column) -> Column:
    """Midnight UTC of the day holding ``epoch`` (epoch seconds)."""
    return F.floor(epoch / F.lit(float(SECONDS_PER_DAY))).cast("long") * F.lit(SECONDS_PER_DAY)


def sample_key(item_id: Column, seed: int) -> Column:
    """Reproducible pseudo-random order of items: hex MD5 of '<seed>:<item_id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), item_id.cast("string")))


def absolute_percentage_error(actual: Column, predicted: Column) -> Column:
    """|actual - predicted| as a fraction of |actual|, floored at EPSILON."""
    return F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(EPSILON))

"""Small DataFrame building blocks shared by several operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.session import materialize

# Largest lookup table derived from the data (work hours of a run) that is
# broadcast to every task; beyond it the join falls back to a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def ordinal(values: DataFrame, column: str, out: str) -> DataFrame:
    """Number the distinct values of ``column`` 0, 1, ... in ascending order.

    Distributed: the values are range-partitioned, numbered inside each
    partition, and shifted by the row counts of the earlier partitions (one
    small table with a row per partition).  No single task sees all values.
    The partitioned values are written down, as both steps must see the same
    ranges, and Spark samples the ranges anew when it repeats a shuffle.
    """
    ranged = materialize(
        values.select(column)
        .distinct()
        .repartitionByRange(column)
        .withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").select(
        column, (F.col("_local") + F.col("_offset")).cast("int").alias(out)
    )


def long_array(values: list[int]) -> Column:
    """A constant array<bigint> column from a short driver-side list.

    Passed as one JSON text and folded to a constant at planning, so the
    list is not sent element by element.
    """
    return F.from_json(F.lit(json.dumps([int(v) for v in values])), "array<bigint>")


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str, buckets: int = 4096) -> DataFrame:
    """Drop most rows whose ``key`` isn't in ``wanted``, without a shuffle and without losing any that is.

    The keys of ``wanted`` set bits in ``buckets`` bitmaps of 4 KB, by a hash.
    These go to every executor, 16 MB at most however many keys there are.
    A row stays if its bit is set; more keys than bits let all rows through.
    """
    place = F.pmod(F.xxhash64(key), F.lit(buckets * 32768))
    bucket, bit = F.floor(place / 32768).alias("_bucket"), (place % 32768).alias("_bit")
    bitmaps = wanted.select(bucket, bit).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return rows.select("*", bucket, bit).join(F.broadcast(bitmaps), "_bucket").where(is_set).select(rows.columns)

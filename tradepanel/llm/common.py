"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Words between white space, unchanged, as an array; none for a null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def indexes(count: Column) -> Column:
    """0, 1, ... count - 1; empty for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def attach(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Add the columns of ``found`` by ``doc_id``; they replace columns of ``docs`` of the same name."""
    new = {name.lower() for name in found.columns} - {"doc_id"}
    return docs.select([name for name in docs.columns if name.lower() not in new]).join(found, "doc_id", "left")


def covered(starts: Column, length: int) -> Column:
    """How many positions the spans [start, start + length) cover together; ``starts`` must ascend."""
    grown = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("end")),
        lambda seen, start: F.struct(
            (seen["n"] + start + length - F.greatest(start.cast("bigint"), seen["end"])).alias("n"),
            (start + length).cast("bigint").alias("end"),
        ),
    )
    return grown["n"]


def computed_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that a later filter reads as they are.

    Otherwise the optimizer moves such a filter below the columns, and with it
    a copy of all that they are computed from, once for every array element.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    kept = [name for name in rows.columns if name not in columns]
    return rows.select(*kept, F.explode_outer(F.array(values)).alias("_values")).select(*kept, "_values.*")


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``size`` bytes, or are a single one."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, batch.num_rows] if batch.num_rows else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)

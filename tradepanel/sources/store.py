"""The quote store: Parquet tables under one root folder.

``prices`` holds hourly quotes, ``catalogue`` the item dimension and
``blacklist`` the hours known to hold no data.  A table starts as
``<root>/<name>.parquet``, one file or a folder of part files.  Every run
changes all its tables in one commit (:mod:`tradepanel.sources.commits`),
and reading a table gives its first files together with all commits.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradepanel import schemas
from tradepanel.sources.commits import ADDED, REMOVED, Change, CommitLog

TABLES = {
    "prices": schemas.PRICES,
    "catalogue": schemas.CATALOGUE,
    "blacklist": schemas.BLACKLIST,
    "snapshots": schemas.SNAPSHOTS,
    "mapping_pages": schemas.MAPPING_PAGES,
    "responses": schemas.SNAPSHOTS,
    "failed_payloads": schemas.FAILED_PAYLOADS,
}

# What identifies a row where a later commit replaces or removes earlier ones.
KEYS = {"prices": ("item_id", "datetime"), "blacklist": ("timestamp",), "catalogue": ("id",)}


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema.

    With ``check`` the footers of all files are compared with the declaration
    first, so a renamed, added or retyped column in any of them fails loudly
    instead of reading as nulls.  Spark merges the footers in tasks; no rows
    are read for the check.
    """
    if check:
        wanted = _shape(schema)
        try:
            found = _shape(spark.read.option("mergeSchema", "true").parquet(path).schema)
        except Exception as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaMismatch(f"{path}: the files differ in their column types") from error
        if found != wanted:
            raise SchemaMismatch(f"{path}: expected columns {wanted}, found {found}")
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class PriceStore:
    """Location of a quote store and typed access to its tables."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name)) or self.log.holds(name)

    def read(self, name: str, check: bool = True, after: int | None = None) -> DataFrame:
        """A table as the newest commit leaves it; ``after`` gives only the rows of later commits."""
        committed = self.log.holds(name)
        first = None
        if not committed or _exists(self.spark, self.path(name)):
            first = read_table(self.spark, self.path(name), TABLES[name], check)
        return self.log.read(name, first, TABLES[name], KEYS.get(name, ()), after) if committed else first

    # -- scans -------------------------------------------------------------
    def prices(self) -> DataFrame:
        """Every stored quote, repeats included, with the typed hour."""
        return self.read("prices")

    def catalogue(self) -> DataFrame:
        """The stored item dimension, exactly as stored."""
        return self.read("catalogue")

    def blacklist(self) -> DataFrame:
        """Hours known to be empty; an absent table reads as no hours."""
        if not self.exists("blacklist"):
            return self.spark.createDataFrame([], schemas.BLACKLIST)
        return self.read("blacklist")

    def snapshots(self) -> DataFrame:
        """Landed raw hourly payloads."""
        return self.read("snapshots")

    def mapping_pages(self) -> DataFrame:
        """Landed raw catalogue pages."""
        return self.read("mapping_pages")

    # -- changes -----------------------------------------------------------
    def commit(self, changes: list[Change], **notes) -> int:
        """Change several tables at once, each in its declared column order."""
        columns = lambda name, kind: KEYS[name] if kind == REMOVED else TABLES[name].names
        return self.log.commit([(name, kind, rows.select(*columns(name, kind))) for name, kind, rows in changes], **notes)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to one table."""
        self.commit([(name, ADDED, rows)])


def register_views(store: PriceStore) -> None:
    """Expose the store's tables to Spark SQL as temporary views.

    ``items`` is the id and name view of the catalogue, the columns most
    queries need from it.
    """
    store.prices().createOrReplaceTempView("prices")
    catalogue = store.catalogue()
    catalogue.createOrReplaceTempView("catalogue")
    catalogue.select("id", "name").createOrReplaceTempView("items")
    store.blacklist().createOrReplaceTempView("blacklist")


def sql_query(store: PriceStore, statement: str) -> DataFrame:
    """Run a caller-supplied Spark SQL statement over the store's tables."""
    register_views(store)
    return store.spark.sql(statement)

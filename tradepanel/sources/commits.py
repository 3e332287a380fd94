"""Changes to a store that readers see all at once or not at all.

A run writes its rows to folders of its own and then one small file,
``commits/<number>.json``, which names the folders that every changed table
now consists of.  Readers look at the newest such file only, so a run that
stops before it has written the file leaves no trace, and its folders are
never read.  Rows carry the number of their commit: a later commit can
replace or remove earlier rows by their key without rewriting them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ADDED = "added"  # rows beside the earlier ones
REPLACING = "replacing"  # rows instead of earlier ones with the same key
REMOVED = "removed"  # keys whose earlier rows no longer count
WHOLE = "whole"  # all rows of the table from now on

Change = tuple[str, str, DataFrame]  # table, one of the kinds above, rows
NUMBER = "_commit"


class CommitConflict(RuntimeError):
    """Another run has committed since this one looked at the store."""


class CommitLog:
    """The commits of one store folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.folder = os.path.join(root, "commits")

    def _files(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def state(self) -> dict:
        """Number of the newest commit, the parts of every table, and the notes of the runs."""
        jvm, files, folder = self._files()
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        names = [name for name in names if name.endswith(".json")]
        if not names:
            return {"number": 0, "tables": {}, "notes": {}}
        stream = files.open(jvm.org.apache.hadoop.fs.Path(folder, max(names)))
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, changes: Sequence[Change], **notes) -> int:
        """Write the rows of all changes, then make them visible together; returns the commit's number."""
        state = self.state()
        number = state["number"] + 1
        run = f"runs/{number:08d}-{uuid.uuid4().hex}"
        tables = dict(state["tables"])
        for table, kind, rows in changes:
            path = f"{run}/{table}-{kind}"
            rows.withColumn(NUMBER, F.lit(number)).write.parquet(os.path.join(self.root, path))
            tables[table] = [*([] if kind == WHOLE else tables.get(table, [])), [kind, path]]
        self._publish(number, {"number": number, "tables": tables, "notes": {**state["notes"], **notes}})
        return number

    def _publish(self, number: int, state: dict) -> None:
        jvm, files, folder = self._files()
        path = lambda name: jvm.org.apache.hadoop.fs.Path(folder, name)
        final, draft = path(f"{number:08d}.json"), path(f"_{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(state), "utf-8"))
        stream.close()
        if files.exists(final) or not files.rename(draft, final):  # a rename is all or nothing
            raise CommitConflict(f"commit {number} of {self.root} exists; run again")

    def holds(self, table: str) -> bool:
        return table in self.state()["tables"]

    def read(self, table: str, first: DataFrame | None, schema: T.StructType, key: Sequence[str], after: int | None = None) -> DataFrame:
        """The rows of a table: ``first`` (what it held before any commit) and all changes since.

        ``after`` leaves out the rows of commits up to that number; the first rows have 0.
        """
        parts = self.state()["tables"].get(table, [])
        folders = lambda *kinds: [os.path.join(self.root, path) for kind, path in parts if kind in kinds]
        read = lambda paths: self.spark.read.schema(T.StructType([*schema, T.StructField(NUMBER, T.IntegerType())])).parquet(*paths)
        rows = None if first is None or (parts and parts[0][0] == WHOLE) else first.withColumn(NUMBER, F.lit(0))
        if written := folders(ADDED, REPLACING, WHOLE):
            rows = read(written) if rows is None else rows.unionByName(read(written))
        if rows is None:
            return self.spark.createDataFrame([], schema)
        if outdated := folders(REPLACING, REMOVED):
            newest = read(outdated).groupBy(*key).agg(F.max(NUMBER).alias("_newest"))
            rows = rows.join(newest, list(key), "left").where(f"_newest is null or {NUMBER} >= _newest")
        if after is not None:
            rows = rows.where(F.col(NUMBER) > after)
        return rows.select(*schema.names)

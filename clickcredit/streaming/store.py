"""Durable, versioned state of an incrementally maintained job.

Each batch writes its state tables into fresh folders and then appends one
commit record naming them.  A batch counts as done only once its record
exists, so a job stopped at any point resumes from the last committed batch:
half-written folders of an unfinished batch are never referenced, and a batch
delivered again after a failure (same batch id) is recognised and skipped.
Nothing is deleted.

Tables that grow with traffic are kept in buckets.  Rows carry their bucket's
name in the column ``_bucket``: a hash of their key, or a date.  The commit
record names the current folder of each bucket, and a batch reads and rewrites
only the buckets that its own rows belong to.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The current folder of each bucket of a table.
Buckets = dict[str, str]
#: Session setting for the number of hash buckets of new stores, and its default.
BUCKETS_SETTING, DEFAULT_BUCKETS = "spark.clickcredit.state.buckets", "16"


class StateStore:
    """Commit log plus versioned state folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = posixpath.join(self.root, "commits")
        #: Hash buckets; a store keeps the number that it began with.
        self.buckets = int(spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS))
        self._newest: tuple[int, dict[str, str | Buckets]] | None = None

    def _records(self) -> DataFrame | None:
        """All commit records (batch, tables as JSON), or None before the first."""
        try:
            return self.spark.read.schema("batch long, tables string").option("recursiveFileLookup", "true").json(self._log)
        except AnalysisException:
            return None

    def last_commit(self) -> tuple[int, dict[str, str | Buckets]] | None:
        """(batch id, table folders) of the newest committed batch, if any.

        Reads the commit log once, one small record per batch, and brings back
        only its newest record.
        """
        if self._newest is not None:
            return self._newest
        records = self._records()
        if records is None:
            return None
        newest = records.orderBy(F.col("batch").desc()).limit(1).collect()
        if not newest:
            return None
        tables = json.loads(newest[0].tables)
        self.buckets = tables.pop("buckets")
        self._newest = int(newest[0].batch), tables
        return self._newest

    def committed(self, name: str) -> list[str]:
        """Folders that table ``name`` got in all committed batches."""
        records = self._records()
        if records is None:
            return []
        folder = F.get_json_object("tables", f"$.{name}").alias("folder")
        return [r.folder for r in records.select("batch", folder).where("folder IS NOT NULL").orderBy("batch").collect()]

    def commit(self, batch: int, tables: dict[str, str | Buckets]) -> None:
        """Marks ``batch`` done with its state folders."""
        record = json.dumps({**tables, "buckets": self.buckets}, sort_keys=True)
        path = posixpath.join(self._log, f"b{batch:012d}-{uuid.uuid4().hex[:12]}")
        self.spark.createDataFrame([(batch, record)], "batch long, tables string").coalesce(1).write.mode("errorifexists").json(path)
        self._newest = batch, tables

    def _folder(self, batch: int, name: str) -> str:
        return posixpath.join(self.root, "state", name, f"_batch=b{batch:012d}-{uuid.uuid4().hex[:12]}")

    def write(self, batch: int, name: str, df: DataFrame) -> str:
        """Writes one state table of ``batch`` to a fresh folder."""
        path = self._folder(batch, name)
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    # --- tables in buckets ---------------------------------------------------------

    def bucket(self, key: str) -> Column:
        """The hash bucket of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("string").alias("_bucket")

    def touched(self, *tables: DataFrame | None) -> list[str]:
        """The buckets to which rows of the given tables belong."""
        buckets = reduce(DataFrame.unionAll, [df.select("_bucket") for df in tables if df is not None])
        return sorted(r[0] for r in buckets.distinct().collect())

    def write_parts(self, batch: int, name: str, rows: DataFrame) -> str:
        """Writes rows to a fresh folder with a subfolder for each bucket.

        Spark splits a bucket that is much larger than others over several tasks.
        """
        path = self._folder(batch, name)
        rows.hint("rebalance", "_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(path)
        return path

    def written_buckets(self, path: str) -> set[str]:
        """The buckets of the rows that :meth:`write_parts` wrote to a folder, from the names of its files."""
        files = self.spark.read.schema("_bucket string").parquet(path).inputFiles()
        return {file.split("_bucket=")[-1].split("/")[0] for file in files}

    def read_parts(self, name: str, folders: list[str], schema: StructType, only: list[str]) -> DataFrame:
        """The rows that :meth:`write_parts` wrote to the given folders, of the buckets ``only``."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(StructType([*schema.fields]).add("_batch", "string").add("_bucket", "string"))
        rows = reader.option("basePath", posixpath.join(self.root, "state", name)).parquet(*folders)
        return rows.where(F.col("_bucket").isin(only)).select(*schema.fieldNames())

    def write_buckets(self, batch: int, name: str, rows: DataFrame, files: Buckets, touched: list[str]) -> Buckets:
        """Replaces the buckets ``touched`` by ``rows`` and returns the folders of all buckets."""
        path = self.write_parts(batch, name, rows)
        new = {b: posixpath.join(path, f"_bucket={b}") for b in self.written_buckets(path)}
        return {b: folder for b, folder in files.items() if b not in touched} | new

    def read_buckets(self, files: Buckets, schema: StructType, only: list[str] | None = None) -> DataFrame:
        """A table in buckets, or the part of it in the buckets ``only``."""
        paths = [folder for bucket, folder in files.items() if only is None or bucket in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update_buckets(self, batch: int, name: str, rows: DataFrame, key: str, files: Buckets) -> Buckets:
        """Brings a table in hash buckets to ``rows``, writing only those buckets whose rows have changed.

        Old and new buckets are compared by the number and the sum of their rows' hashes.
        """
        rows = rows.select("*", self.bucket(key))
        if not files:
            return self.write_buckets(batch, name, rows, {}, [])

        def sums(table: DataFrame) -> set[tuple]:
            mark = F.xxhash64(*(c for c in rows.columns if c != "_bucket")).cast("decimal(20,0)")
            return {tuple(r) for r in table.groupBy("_bucket").agg(F.count("*"), F.sum(mark)).collect()}

        old = self.read_buckets(files, rows.drop("_bucket").schema).select("*", self.bucket(key))
        changed = sorted({bucket for bucket, *_ in sums(rows) ^ sums(old)})
        return self.write_buckets(batch, name, rows.where(F.col("_bucket").isin(changed)), files, changed) if changed else files

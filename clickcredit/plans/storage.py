"""Where jobs write, and how a written table replaces its earlier version.

Every job writes below the shared folder that the cluster names in
``spark.checkpoint.dir`` (read from the session, never set here), in a
subfolder per job.  Each write goes to a fresh version folder; the catalog
table of the same name is then pointed at it in one metadata operation.  A
run stopped part way leaves at most an unreferenced version folder, so a
reader sees either the previous complete table or the new one, never a
partial or doubled one.  Nothing here deletes files.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs write their tables below the "
            "cluster's shared checkpoint folder"
        )
    return root.rstrip("/")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, for plans
    that read one intermediate result several times: later stages read the
    saved rows instead of recomputing them, and a lost executor does not send
    the work back to the sources.  Runs a job.  Without a checkpoint folder
    ``df`` is returned unchanged, and the branches recompute it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def job_root(spark: SparkSession, job: str, base: str | None = None, source: str | None = None) -> str:
    """Folder of one job's output, below ``base`` or the shared root.

    Jobs that resume from earlier runs (incremental and streaming ones) pass
    their input location as ``source``: their progress and state belong to
    that input, so each input gets its own subfolder.
    """
    root = posixpath.join(base.rstrip("/") if base else shared_root(spark), "clickcredit", job)
    if source is None:
        return root
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return posixpath.join(root, f"input-{digest}")


def new_version(table_root: str) -> str:
    """A fresh, never used folder for the next version of a table."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(table_root, f"v={stamp}-{uuid.uuid4().hex[:12]}")


def write_version(df: DataFrame, table_root: str, **options: str) -> str:
    """Writes ``df`` as Parquet into a new version folder and returns it.

    The write refuses an existing folder, so no version is ever overwritten.
    """
    path = new_version(table_root)
    df.write.options(**options).mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Points catalog table ``name`` at the Parquet folder ``path``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def publish_view(spark: SparkSession, name: str, root: str, folders: list[str], columns: list[str], where: str = "true") -> None:
    """Makes view ``name`` show the rows of several Parquet folders below ``root``, replacing its earlier form at once."""
    inner = ",".join(posixpath.relpath(folder, root) for folder in folders)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{root}/{{{inner}}}` WHERE {where}")


def save_table(spark: SparkSession, df: DataFrame, name: str, table_root: str) -> DataFrame:
    """Writes a new version of table ``name``, publishes it and returns a
    reader of exactly that version."""
    path = write_version(df, table_root)
    publish(spark, name, path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(spark: SparkSession, df: DataFrame, table_root: str, **options: str) -> DataFrame:
    """Materialises ``df`` in the shared folder and reads it back.

    Used where one intermediate result feeds several outputs: it is computed
    once, and a lost executor later re-reads the files instead of recomputing
    the whole lineage.  ``options`` go to the Parquet writer.
    """
    path = write_version(df, table_root, **options)
    return spark.read.schema(df.schema).parquet(path)

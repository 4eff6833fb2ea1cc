"""Where jobs write their tables, and versioned tables on plain Parquet.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to the SQL warehouse folder), so every
executor and a restarted driver see the same files. Each job run takes a
fresh folder; nothing here deletes files.

A versioned table is a folder of complete snapshots ``v=<n>``. A version
counts once Spark has written its ``_SUCCESS`` marker, so readers keep
seeing the previous version until a new one is complete.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "encore"
_VERSION_RE = re.compile(r"^v=(\d+)$")


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's checkpoint folder.

    Only a local session may do without one and use its warehouse folder; on a
    cluster that may be a folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + ROOT_NAME


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:10]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` whose write has completed, ascending."""
    fs, jpath = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        match = _VERSION_RE.match(name)
        if match and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(match.group(1)))
    return sorted(found)


def version_path(table: str, version: int) -> str:
    return f"{table}/v={version:012d}"


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """Newest complete version, optionally only among those below ``below``."""
    versions = committed_versions(spark, table)
    if below is not None:
        versions = [v for v in versions if v < below]
    return versions[-1] if versions else None


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write ``df`` as version ``version``; rewriting the same version is idempotent."""
    path = version_path(table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, table: str, version: int, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table, version))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; name one under the output root only if none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{output_root(spark)}/_checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` to the shared folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

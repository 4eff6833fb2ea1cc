"""Readers for the input tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.delimited import read_delimited
from encore.sources.schemas import CATALOG_RAW, TABLE_SCHEMAS
from encore.storage import is_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog: ingest key, titles and the ten features as text, unchanged."""
    return read_table(spark, data_dir, "track_catalog").select(*CATALOG_RAW.fieldNames())


def read_catalog_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a delivered catalog: a delimited file, or a folder of them, with header names and every value as text.

    ``track_id`` is the row's position in the delivery, counted from 0. See
    :func:`encore.sources.delimited.read_delimited` for quotes, line breaks and errors.
    """
    names = [f for f in CATALOG_RAW.fieldNames() if f != "track_id"]
    return read_delimited(spark, path, names, sep).withColumnRenamed("position", "track_id")


def listener_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listener documents: key, email and the ranked top tracks as stored."""
    return read_table(spark, data_dir, "listener_docs").select("listener_id", "email", "top_tracks")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one input table of ``data_dir`` with its declared schema.

    The table is a folder of part files, which are picked up as they land, or
    one file; ``max_files`` bounds how many enter each micro-batch.
    """
    if is_folder(spark, table_path(data_dir, name)):
        return stream_folder(spark, table_path(data_dir, name), name, max_files)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(data_dir)


def stream_folder(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``path`` with the schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)

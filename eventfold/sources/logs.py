"""Reading and writing keyed logs.

A log is a Parquet table (a file or a folder of files) with the envelope
``key, seq, sub, ts`` and the columns of its kind, read with an explicit schema so
that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventfold.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``name.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the log or raw table ``name`` stored at ``path`` with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return read_log(spark, table_path(folder, name), name)


def read_log_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a log folder as a stream of appended Parquet files (explicit schema)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_log(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write rows as a Parquet log.

    ``mode="overwrite"`` makes a rerun replace its output; ``"append"`` adds rows, as a
    job that feeds a shared log does.  ``partition_by`` splits one result into several
    logs (for example one folder per route).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

"""Keyed snapshot tables built in loads and merged as upserts.

A snapshot keeps, per key, the row with the greatest order -- deletes included, as
tombstones, so that a late row with an older order arriving in a later load can never
bring a deleted key back.  Merging is a max per key: associative, commutative and
idempotent, so any split of the rows into loads, merged in any order and any number
of times, gives the same table.  Readers see the snapshot without its tombstones.

Each merge writes a new folder and reads it back, which also cuts the lineage
between loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.changelog import latest_per_key


def fold_load(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Newest row per key of one load (tombstones kept)."""
    return latest_per_key(rows, keys, order)


def merge_load(snapshot: DataFrame, rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert a load into a snapshot: per key the greater order wins, from either side."""
    return latest_per_key(snapshot.unionByName(rows.select(*snapshot.columns)), keys, order)


def merge_into(
    spark: SparkSession, current: str | None, rows: DataFrame, keys: list[str], order: list[str], target: str
) -> DataFrame:
    """Merge ``rows`` into the snapshot stored at ``current`` (None to start one) and
    write the result to ``target``, a new folder; return it read back.

    Writing to a new folder keeps every version readable while the next is written,
    and works on any file system Spark writes to.
    """
    if current is None:
        merged = fold_load(rows, keys, order)
    else:
        merged = merge_load(spark.read.schema(rows.schema).parquet(current), rows, keys, order)
    merged.select(*rows.columns).write.mode("overwrite").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def visible(snapshot: DataFrame, value: str) -> DataFrame:
    """The snapshot without tombstones (rows whose ``value`` is null)."""
    return snapshot.filter(F.col(value).isNotNull())

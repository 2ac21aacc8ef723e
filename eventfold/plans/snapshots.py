"""Current-state tables built in two loads, the second merged as upserts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.snapshot import merge_into, visible
from eventfold.plans.tables import CELL_OCCUPANCY_SQL, STATUS_TABLE_SQL
from eventfold.session import scratch_root

SPLIT_AT = dt.datetime(2025, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)

# Merging in loads gives exactly the table folded from all rows at once.
STATUS_SNAPSHOT_MERGE_SQL = STATUS_TABLE_SQL
OCCUPANCY_SNAPSHOT_MERGE_SQL = CELL_OCCUPANCY_SQL


def split_loads(rows: DataFrame, at: dt.datetime = SPLIT_AT) -> tuple[DataFrame, DataFrame]:
    """Distinct rows with ``ts`` before ``at``, and the rest."""
    before = F.coalesce(F.col("ts") < F.lit(at).cast("timestamp"), F.lit(False))
    distinct = rows.distinct()
    return distinct.filter(before), distinct.filter(~before)


def _two_loads(spark: SparkSession, rows: DataFrame, keys: list[str], root: str) -> DataFrame:
    first, second = split_loads(rows)
    one = os.path.join(root, "load1")
    merge_into(spark, None, first, keys, ["seq", "sub"], one)
    return merge_into(spark, one, second, keys, ["seq", "sub"], os.path.join(root, "load2"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared scratch root."""
    return os.path.join(scratch_root(spark), name, uuid.uuid4().hex)


def status_snapshot_merge(spark: SparkSession, statuses: DataFrame, root: str | None = None) -> DataFrame:
    """Current-status table written from the first load and merged with the second;
    a winning delete removes the game."""
    root = root or run_folder(spark, "status_snapshot")
    rows = statuses.select("key", "seq", "sub", "ts", "status")
    table = _two_loads(spark, rows, ["key"], root)
    return visible(table, "status").select("key", "status", "seq", "sub", "ts")


def occupancy_snapshot_merge(spark: SparkSession, entries: DataFrame, root: str | None = None) -> DataFrame:
    """Cell-occupancy table written from the first load and merged with the second."""
    root = root or run_folder(spark, "occupancy_snapshot")
    rows = entries.select("key", "x", "y", "seq", "sub", "ts", "busy", "kind")
    table = _two_loads(spark, rows, ["key", "x", "y"], root)
    return table.select("key", "x", "y", "busy", "kind", "seq", "sub", "ts")

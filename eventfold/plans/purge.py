"""Removing the history of deleted games from the logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.transforms import distinct_rows, merge_logs
from eventfold.plans.quality import LOG_NAMES
from eventfold.sources.logs import write_log

PURGED_ROWS_SQL = (
    "WITH cuts AS (SELECT key, max((seq, sub)) AS cut FROM status_log WHERE status IS NULL GROUP BY key)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{log}' AS log, key, count(*) FILTER ((seq, sub) <= cut) AS removed, count(*) FILTER ((seq, sub) > cut) AS kept\n"
        f"FROM (SELECT DISTINCT * FROM {log}) JOIN cuts USING (key) GROUP BY key"
        for log in LOG_NAMES
    )
)


def deletion_cuts(statuses: DataFrame) -> DataFrame:
    """The order of each deleted game's last delete."""
    return statuses.filter(F.col("status").isNull()).groupBy("key").agg(F.max(F.struct("seq", "sub")).alias("cut"))


def purge(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """A log's distinct rows without those up to their game's last delete."""
    kept = F.col("cut").isNull() | (F.struct("seq", "sub") > F.col("cut"))
    return distinct_rows(rows).join(cuts, "key", "left").filter(kept).drop("cut")


def purged_rows(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and deleted game: distinct rows that a purge removes and keeps."""
    cuts = deletion_cuts(logs["status_log"])
    gone = F.struct("seq", "sub") <= F.col("cut")
    return merge_logs(*(
        rows.join(cuts, "key").distinct().groupBy("key")
        .agg(F.count(F.when(gone, 1)).alias("removed"), F.count(F.when(~gone, 1)).alias("kept"))
        .select(F.lit(name).alias("log"), "key", "removed", "kept")
        for name, rows in logs.items()
    ))


def write_purged_logs(logs: dict[str, DataFrame], target: str) -> None:
    """Write each log without the history of deleted games as ``<log>.parquet`` in ``target``."""
    cuts = deletion_cuts(logs["status_log"])
    for name, rows in logs.items():
        write_log(purge(rows, cuts), os.path.join(target, f"{name}.parquet"))

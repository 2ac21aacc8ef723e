"""Heartbeats: one tick per grid instant while a game's status says it runs.

A live system fires a wall-clock timer for every active game.  Over recorded logs the
same ticks follow from the status history: each STARTED or RUNNING row opens an
interval up to the game's next status row, and the interval is resampled on a fixed
event-time grid anchored at the epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.intervals import grid_points
from eventfold.operators.scan import Running, ordered_scan
from eventfold.schemas import TICK_PERIOD_MS

HEARTBEATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM status_log WHERE status IS NULL OR status <> 'INITIALIZING'),
n AS (SELECT key, status, ts, lead(ts) OVER (PARTITION BY key ORDER BY seq, sub, ts, status) AS nts FROM r),
u AS (SELECT max(ts) AS until FROM status_log),
iv AS (SELECT key, epoch_us(ts) AS s, epoch_us(coalesce(nts, until)) AS e
       FROM n, u WHERE status IN ('STARTED', 'RUNNING'))
SELECT DISTINCT key, make_timestamp(g * 500000) AS tick_ts
FROM (SELECT key, unnest(generate_series((s + 499999) // 500000, (e + 499999) // 500000 - 1)) AS g FROM iv)
"""


def running_intervals(statuses: DataFrame, until: dt.datetime | int) -> DataFrame:
    """Intervals ``[start, end)`` during which each game runs.

    Distinct rows other than INITIALIZING (deletes included) are taken per key in
    (seq, sub) order; each STARTED or RUNNING row runs from its ts to the ts of the
    key's next such row, or to ``until`` (a datetime or epoch microseconds) for the
    last.  ``seq`` and ``sub`` name the opening row.
    """
    rows = statuses.filter(F.col("status").isNull() | (F.col("status") != "INITIALIZING")).distinct()
    neg = rows.withColumns(
        {"_nseq": -F.col("seq"), "_nsub": -F.col("sub"), "_nts": -F.unix_micros("ts"), "_nst": F.xxhash64("status")}
    )
    nxt = ordered_scan(
        neg,
        ["key"],
        ["_nseq", "_nsub", "_nts", "_nst"],
        [Running("_next_ts", "last", F.col("ts"), inclusive=False)],
    )
    until_col = until if not isinstance(until, (dt.datetime, str)) else F.lit(until).cast("timestamp")
    if isinstance(until, int):
        until_col = F.timestamp_micros(F.lit(until))
    return nxt.filter(F.col("status").isin("STARTED", "RUNNING")).select(
        "key", "seq", "sub", F.col("ts").alias("start"), F.coalesce(F.col("_next_ts"), until_col).alias("end")
    )


def heartbeats(statuses: DataFrame, period_ms: int = TICK_PERIOD_MS, until: dt.datetime | None = None) -> DataFrame:
    """One row per (game, grid instant) inside a running interval.

    ``until`` closes the last interval of every game; by default it is the greatest
    ``ts`` in the status log (measured with one small aggregate, in microseconds).
    """
    if until is None:
        until = statuses.agg(F.max(F.unix_micros("ts"))).first()[0]
    if until is None:
        return statuses.sparkSession.createDataFrame([], "key string, tick_ts timestamp")
    if isinstance(until, dt.datetime) and until.tzinfo is None:
        until = until.replace(tzinfo=dt.timezone.utc)
    intervals = running_intervals(statuses, until)
    return grid_points(intervals, ["key"], "start", "end", period_ms * 1000, out="tick_ts")

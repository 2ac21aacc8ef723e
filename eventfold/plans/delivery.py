"""Did running games get their ticks?  Due against delivered, and the longest silence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.gaps import longest_gaps
from eventfold.operators.scan import bucket_width
from eventfold.plans.heartbeats import running_intervals
from eventfold.schemas import TICK_PERIOD_MS

TICK_DELIVERY_SQL = """
WITH r AS (SELECT DISTINCT * FROM status_log WHERE status IS NULL OR status <> 'INITIALIZING'),
n AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY seq, sub) AS next_ts FROM r),
runs AS (SELECT key, seq, sub, ts AS start_ts, coalesce(next_ts, (SELECT max(ts) FROM status_log)) AS end_ts
         FROM n WHERE status IN ('STARTED', 'RUNNING')),
t AS (SELECT DISTINCT * FROM tick_log),
p AS (SELECT runs.*, t.ts AS beat FROM runs LEFT JOIN t ON t.key = runs.key AND t.ts >= start_ts AND t.ts < end_ts
      WHERE end_ts > start_ts),
g AS (SELECT *, epoch_us(beat) - epoch_us(lag(beat, 1, start_ts) OVER (PARTITION BY key, seq, sub ORDER BY beat)) AS gap FROM p)
SELECT key, seq, sub, start_ts, end_ts,
       (epoch_us(end_ts) + 499999) // 500000 - (epoch_us(start_ts) + 499999) // 500000 AS due,
       count(beat) AS ticks,
       greatest(coalesce(max(gap), 0), epoch_us(end_ts) - epoch_us(coalesce(max(beat), start_ts))) AS silence_us
FROM g GROUP BY key, seq, sub, start_ts, end_ts
"""


def tick_delivery(statuses: DataFrame, ticks: DataFrame, period_ms: int = TICK_PERIOD_MS) -> DataFrame:
    """One row for every stretch in which a game ran: ticks due, ticks delivered, longest silence.

    Stretches are those of the heartbeats, the last one of a game ending with the status log.
    Ticks are due on the heartbeats' grid.  A tick belongs to every stretch that holds its event
    time, whenever it arrived.
    """
    until = statuses.agg(F.max(F.unix_micros("ts"))).first()[0]
    runs = running_intervals(statuses, until if until is not None else 0).select(
        "key", "seq", "sub", F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end")
    )
    beats = ticks.distinct().select("key", "seq", "sub", F.unix_micros("ts").alias("at"))
    width = bucket_width(ticks.select(F.unix_micros("ts").alias("at")), "at")
    found = longest_gaps(runs, beats, ["key"], ["seq", "sub"], ["seq", "sub"], width)
    period = period_ms * 1000
    grid = lambda c: F.expr(f"(`{c}` + pmod(-`{c}`, {period}L)) div {period}L")
    return found.select(
        "key", "seq", "sub", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("end").alias("end_ts"),
        (grid("end") - grid("start")).alias("due"), F.col("points").alias("ticks"), F.col("gap").alias("silence_us"),
    )

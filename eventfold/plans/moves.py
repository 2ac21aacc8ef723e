"""Judging movement key presses against the state that held when they arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import intended_direction, is_move_key, opposite_direction
from eventfold.operators.lookup import State, lookup_asof

# Shared by the SQL checks below: an order value that compares like (seq, sub).
_ORD = "(CAST({t}.seq AS HUGEINT) * 4294967296 + {t}.sub)"

INPUTS_WITH_STATUS_SQL = f"""
WITH i AS (SELECT DISTINCT key, seq, sub, ts, value, {_ORD.format(t='input_log')} AS o FROM input_log),
s AS (SELECT key, status, {_ORD.format(t='status_log')} AS o FROM status_log)
SELECT i.key, i.seq, i.sub, i.ts, i.value, s.status
FROM i ASOF LEFT JOIN s ON i.key = s.key AND i.o > s.o
"""

MOVES_WITH_STATUS_SQL = f"""
WITH i AS (SELECT DISTINCT key, seq, sub, ts, value, {_ORD.format(t='input_log')} AS o FROM input_log
           WHERE value IN ('UP', 'DOWN', 'LEFT', 'RIGHT')),
s AS (SELECT key, status, {_ORD.format(t='status_log')} AS o FROM status_log)
SELECT i.key, i.seq, i.sub, i.ts, i.value, s.status
FROM i ASOF JOIN s ON i.key = s.key AND i.o > s.o
WHERE s.status IS NOT NULL
"""

VALIDATE_MOVES_SQL = f"""
WITH m AS (SELECT DISTINCT key, seq, sub, ts, value, {_ORD.format(t='input_log')} AS o FROM input_log
           WHERE value IN ('UP', 'DOWN', 'LEFT', 'RIGHT')),
s AS (SELECT key, status, {_ORD.format(t='status_log')} AS o FROM status_log),
d AS (SELECT key, direction, {_ORD.format(t='direction_log')} AS o FROM direction_log),
j AS (
  SELECT m.key, m.seq, m.sub, m.ts, m.value,
         CASE m.value WHEN 'UP' THEN 'NORTH' WHEN 'DOWN' THEN 'SOUTH'
                      WHEN 'RIGHT' THEN 'EAST' WHEN 'LEFT' THEN 'WEST' END AS intended,
         s.status, d.direction
  FROM m ASOF LEFT JOIN s ON m.key = s.key AND m.o > s.o
         ASOF LEFT JOIN d ON m.key = d.key AND m.o > d.o)
SELECT *, CASE
    WHEN status IS NULL THEN 'no_status'
    WHEN status <> 'RUNNING' THEN 'not_running'
    WHEN direction IS NULL THEN 'no_direction'
    WHEN (intended, direction) IN (('NORTH', 'SOUTH'), ('SOUTH', 'NORTH'), ('EAST', 'WEST'), ('WEST', 'EAST'))
      THEN 'reversal'
    ELSE 'accepted' END AS verdict
FROM j
"""

DIRECTION_UPDATES_SQL = f"""
SELECT key, seq, sub, ts, intended AS direction FROM ({VALIDATE_MOVES_SQL}) WHERE verdict = 'accepted'
"""


def inputs_with_status(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every distinct key press with the game status that held when it arrived.

    The status is that of the newest status row of the key with strictly smaller
    order, null when there is none or it is a delete.  Presses are all kept.
    """
    seen = lookup_asof(inputs, ["key"], [State("_st", statuses, {"status": "status"})])
    return seen.select("key", "seq", "sub", "ts", "value", F.col("_st.status").alias("status"))


def moves_with_status(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Movement presses with their status as of arrival; presses without one drop."""
    moves = inputs.filter(is_move_key("value"))
    seen = lookup_asof(moves, ["key"], [State("_st", statuses, {"status": "status"})])
    return seen.filter(F.col("_st.status").isNotNull()).select(
        "key", "seq", "sub", "ts", "value", F.col("_st.status").alias("status")
    )


def move_verdict(status: Column, direction: Column, intended: Column) -> Column:
    """The first reason to reject a movement press in this state, else ``accepted``."""
    return (
        F.when(status.isNull(), F.lit("no_status"))
        .when(status != "RUNNING", F.lit("not_running"))
        .when(direction.isNull(), F.lit("no_direction"))
        .when(F.coalesce(intended == opposite_direction(direction), F.lit(False)), F.lit("reversal"))
        .otherwise(F.lit("accepted"))
    )


def validate_moves(inputs: DataFrame, statuses: DataFrame, directions: DataFrame) -> DataFrame:
    """Label each distinct movement press with a verdict.

    Status and direction are looked up as of arrival in one scan.  The verdict is the
    first that applies: ``no_status``, ``not_running`` (status not RUNNING),
    ``no_direction``, ``reversal`` (the intended direction opposes the current one),
    else ``accepted``.  Repeating the current direction is accepted.
    """
    moves = inputs.filter(is_move_key("value"))
    seen = lookup_asof(
        moves,
        ["key"],
        [
            State("_st", statuses, {"status": "status"}),
            State("_dir", directions, {"direction": "direction"}),
        ],
    )
    status = F.col("_st.status")
    direction = F.col("_dir.direction")
    intended = intended_direction("value")
    verdict = move_verdict(status, direction, intended)
    return seen.select(
        "key", "seq", "sub", "ts", "value",
        intended.alias("intended"), status.alias("status"), direction.alias("direction"),
        verdict.alias("verdict"),
    )


def direction_updates(inputs: DataFrame, statuses: DataFrame, directions: DataFrame) -> DataFrame:
    """Direction changelog rows the movement job writes: one per accepted press."""
    return (
        validate_moves(inputs, statuses, directions)
        .filter(F.col("verdict") == "accepted")
        .select("key", "seq", "sub", "ts", F.col("intended").alias("direction"))
    )

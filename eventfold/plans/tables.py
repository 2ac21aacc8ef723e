"""Current-state tables and update histories folded from the logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import colour_of
from eventfold.operators.changelog import fold_changelog, latest_per_key, with_next_order
from eventfold.operators.queue import live_items, oldest_after_each
from eventfold.operators.scan import deal

STATUS_TABLE_SQL = """
SELECT key, status, seq, sub, ts FROM (
  SELECT DISTINCT * FROM status_log
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, sub DESC, ts DESC, status DESC) = 1)
WHERE status IS NOT NULL
"""

DIRECTION_TABLE_SQL = """
SELECT key, direction, seq, sub, ts FROM (
  SELECT DISTINCT * FROM direction_log
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, sub DESC, ts DESC, direction DESC) = 1)
WHERE direction IS NOT NULL
"""

SNAKE_HEADS_SQL = """
SELECT key, x, y, seq, sub, ts FROM entry_log WHERE kind = 'SNAKE' AND busy
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, sub DESC, ts DESC, x DESC, y DESC) = 1
"""

CELL_OCCUPANCY_SQL = """
SELECT key, x, y, busy, kind, seq, sub, ts FROM entry_log
QUALIFY row_number() OVER (PARTITION BY key, x, y
                           ORDER BY seq DESC, sub DESC, ts DESC, busy DESC, kind DESC) = 1
"""

BOARD_COLORS_SQL = f"""
SELECT key, x, y, CASE WHEN NOT busy THEN 'BLACK' WHEN kind = 'SNAKE' THEN 'GREEN'
                       WHEN kind = 'WALL' THEN 'WHITE' END AS colour
FROM ({CELL_OCCUPANCY_SQL})
"""

BOARD_AT = dt.datetime(2025, 3, 4, 12, 0, 0)

BOARD_AT_TIME_SQL = """
SELECT key, x, y, kind FROM (
  SELECT * FROM entry_log WHERE ts <= TIMESTAMPTZ '2025-03-04 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY key, x, y
                             ORDER BY seq DESC, sub DESC, ts DESC, busy DESC, kind DESC) = 1)
WHERE busy
"""

ACTIVE_GAMES_SQL = """
SELECT key, status IN ('STARTED', 'RUNNING') AS active, seq, sub, ts FROM (
  SELECT DISTINCT * FROM status_log WHERE status IS NULL OR status IN ('STARTED', 'RUNNING', 'PAUSED', 'ENDED')
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, sub DESC, ts DESC, status DESC) = 1)
WHERE status IN ('STARTED', 'RUNNING', 'PAUSED')
"""

STATUS_HISTORY_SQL = """
SELECT key, seq, sub, ts, status,
       lead(seq) OVER w AS next_seq, lead(sub) OVER w AS next_sub
FROM (SELECT DISTINCT * FROM status_log)
WINDOW w AS (PARTITION BY key ORDER BY seq, sub, ts, status)
"""

DIRECTION_HISTORY_SQL = """
SELECT key, seq, sub, ts, direction,
       lead(seq) OVER w AS next_seq, lead(sub) OVER w AS next_sub
FROM (SELECT DISTINCT * FROM direction_log)
WINDOW w AS (PARTITION BY key ORDER BY seq, sub, ts, direction)
"""

# Queue replay as a recursive fold, one key at a time: the plain sequential definition.
_QUEUE_FOLD = """
WITH RECURSIVE s AS (
  SELECT key, seq, sub, ts, x, y, busy,
         row_number() OVER (PARTITION BY key ORDER BY seq, sub, ts, x, y, busy) AS i
  FROM (SELECT DISTINCT key, seq, sub, ts, x, y, busy FROM entry_log WHERE kind = 'SNAKE')),
f(key, i, seq, sub, ts, q) AS (
  SELECT key, i, seq, sub, ts,
         CASE WHEN busy THEN [struct_pack(x := x, y := y, seq := seq, sub := sub)]
              ELSE [] END::STRUCT(x INT, y INT, seq BIGINT, sub BIGINT)[]
  FROM s WHERE i = 1
  UNION ALL
  SELECT s.key, s.i, s.seq, s.sub, s.ts,
         CASE WHEN s.busy THEN list_append(f.q, struct_pack(x := s.x, y := s.y, seq := s.seq, sub := s.sub))
              ELSE f.q[2:] END
  FROM f JOIN s ON s.key = f.key AND s.i = f.i + 1)
"""

TAIL_HISTORY_SQL = _QUEUE_FOLD + """
SELECT key, seq, sub, ts, q[1].x AS tail_x, q[1].y AS tail_y FROM f
"""

LIVE_BODIES_SQL = _QUEUE_FOLD + """
, last AS (SELECT * FROM f QUALIFY i = max(i) OVER (PARTITION BY key))
SELECT key, CAST(p AS INT) AS position, q[p].x AS x, q[p].y AS y, q[p].seq AS seq, q[p].sub AS sub
FROM (SELECT key, q, unnest(range(1, len(q) + 1)) AS p FROM last)
"""

SNAKE_TAILS_SQL = f"""
SELECT key, x, y, seq, sub FROM ({LIVE_BODIES_SQL}) WHERE position = 1
"""


def status_table(statuses: DataFrame) -> DataFrame:
    """Current status per game: the newest row per key, deleted games dropped."""
    return fold_changelog(statuses.distinct(), ["key"], "status").select("key", "status", "seq", "sub", "ts")


def direction_table(directions: DataFrame) -> DataFrame:
    """Current head direction per game: newest row per key, deleted games dropped."""
    return fold_changelog(directions.distinct(), ["key"], "direction").select(
        "key", "direction", "seq", "sub", "ts"
    )


def snake_heads(entries: DataFrame) -> DataFrame:
    """Current head per game: its newest busy SNAKE entry."""
    heads = entries.filter((F.col("kind") == "SNAKE") & F.col("busy")).select("key", "seq", "sub", "ts", "x", "y")
    return latest_per_key(heads, ["key"], ["seq", "sub"]).select("key", "x", "y", "seq", "sub", "ts")


def cell_occupancy(entries: DataFrame) -> DataFrame:
    """Newest entry per game and cell, of either kind; released cells stay with
    busy false and a restart clears nothing.

    Entries are dealt by cell before they are folded.  Folding in the tasks that read them would
    sort each one's rows, and a small file can hold very many entries.
    """
    cells = entries.select("key", "x", "y", "seq", "sub", "ts", "busy", "kind")
    return latest_per_key(deal(cells, "key", "x", "y"), ["key", "x", "y"], ["seq", "sub"]).select(
        "key", "x", "y", "busy", "kind", "seq", "sub", "ts"
    )


def board_colors(entries: DataFrame) -> DataFrame:
    """Each game's board as one colour per cell ever named, from its newest entry."""
    return cell_occupancy(entries).select("key", "x", "y", colour_of("busy", "kind").alias("colour"))


def board_at_time(entries: DataFrame, at: dt.datetime = BOARD_AT) -> DataFrame:
    """Occupied cells per game as they stood at instant ``at`` (UTC).

    Rows count by their event time (``ts <= at``); among them the newest by order
    decides each cell.  The time filter reaches the Parquet scan.
    """
    at_lit = F.lit(at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    seen = entries.filter(F.col("ts") <= at_lit)
    return cell_occupancy(seen).filter("busy").select("key", "x", "y", "kind")


def active_games(statuses: DataFrame) -> DataFrame:
    """Games active or paused after the whole status history.

    STARTED or RUNNING stores active, PAUSED stores paused, ENDED or a delete removes
    the game and other statuses change nothing, so the answer is the newest storing
    or removing row of each key.
    """
    storing = statuses.filter(F.col("status").isNull() | F.col("status").isin("STARTED", "RUNNING", "PAUSED", "ENDED"))
    latest = latest_per_key(storing.select("key", "seq", "sub", "ts", "status"), ["key"], ["seq", "sub"])
    return latest.filter(F.col("status").isin("STARTED", "RUNNING", "PAUSED")).select(
        "key", F.col("status").isin("STARTED", "RUNNING").alias("active"), "seq", "sub", "ts"
    )


def status_history(statuses: DataFrame) -> DataFrame:
    """Every distinct status update with the order at which it stopped holding."""
    return with_next_order(statuses.distinct(), ["key"]).select(
        "key", "seq", "sub", "ts", "status", "next_seq", "next_sub"
    )


def direction_history(directions: DataFrame) -> DataFrame:
    """Every distinct direction update with the order at which it stopped holding."""
    return with_next_order(directions.distinct(), ["key"]).select(
        "key", "seq", "sub", "ts", "direction", "next_seq", "next_sub"
    )


def _snake_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("kind") == "SNAKE").select("key", "seq", "sub", "ts", "x", "y", "busy").distinct()


def tail_history(entries: DataFrame) -> DataFrame:
    """The snake tail right after every distinct SNAKE entry.

    Busy rows append their cell to the game's queue and free rows remove the oldest
    cell (ignored when empty); the tail is the oldest queued cell, null when empty.
    """
    out = oldest_after_each(_snake_rows(entries), ["key"], ["seq", "sub", "ts", "x", "y", "busy"], F.col("busy"), ["x", "y"])
    return out.select("key", "seq", "sub", "ts", F.col("oldest_x").alias("tail_x"), F.col("oldest_y").alias("tail_y"))


def live_bodies(entries: DataFrame) -> DataFrame:
    """The snake cells each game still holds after all entries, oldest first."""
    out = live_items(_snake_rows(entries), ["key"], ["seq", "sub", "ts", "x", "y", "busy"], F.col("busy"))
    return out.select("key", "position", "x", "y", "seq", "sub")


def snake_tails(entries: DataFrame) -> DataFrame:
    """Current tail per game: the oldest cell still queued."""
    return live_bodies(entries).filter(F.col("position") == 1).select("key", "x", "y", "seq", "sub")

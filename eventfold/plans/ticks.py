"""Evaluating ticks: where the snake goes next and whether the game ends.

For each tick the job needs four pieces of state as they stood when it arrived: the
head direction, the head cell (newest busy SNAKE entry), the tail cell (oldest cell of
the snake's queue) and the target cell's newest entry.  Ticks and state rows are shuffled
together once, by game.  A first scan carries direction, head and the queue's counts to
each tick, a second finds the tail by its rank in the queue, and a third, by cell, the
target cell's entry.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import step_dx, step_dy
from eventfold.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, by_key_size, ordered_scan, session_width
from eventfold.operators.transforms import flat_map_values
from eventfold.plans.tables import _QUEUE_FOLD
from eventfold.sources.logs import write_log

_ORD = "CAST({t}.seq AS HUGEINT) * 4294967296 + {t}.sub"

TICKS_ENRICHED_SQL = _QUEUE_FOLD + f"""
, th AS (SELECT key, seq, sub, q[1].x AS tail_x, q[1].y AS tail_y, {_ORD.format(t='f')} AS o FROM f),
t AS (SELECT DISTINCT key, seq, sub, ts, {_ORD.format(t='tick_log')} AS o FROM tick_log),
d AS (SELECT key, direction, {_ORD.format(t='direction_log')} AS o FROM direction_log),
h AS (SELECT key, x, y, {_ORD.format(t='entry_log')} AS o FROM entry_log WHERE kind = 'SNAKE' AND busy)
SELECT t.key, t.seq, t.sub, t.ts, d.direction, h.x AS head_x, h.y AS head_y, th.tail_x, th.tail_y
FROM t ASOF JOIN d ON t.key = d.key AND t.o > d.o
       ASOF JOIN h ON t.key = h.key AND t.o > h.o
       ASOF JOIN th ON t.key = th.key AND t.o > th.o
WHERE d.direction IS NOT NULL AND th.tail_x IS NOT NULL
"""

TICK_TARGET_CELLS_SQL = f"""
WITH en AS ({TICKS_ENRICHED_SQL}),
tg AS (SELECT key, seq, sub, ts,
              head_x + CASE direction WHEN 'EAST' THEN 1 WHEN 'WEST' THEN -1 ELSE 0 END AS target_x,
              head_y + CASE direction WHEN 'NORTH' THEN 1 WHEN 'SOUTH' THEN -1 ELSE 0 END AS target_y,
              {_ORD.format(t='en')} AS o FROM en),
c AS (SELECT key, x, y, busy, kind, seq, sub, {_ORD.format(t='entry_log')} AS o FROM entry_log)
SELECT tg.key, tg.seq, tg.sub, tg.ts, tg.target_x, tg.target_y,
       c.busy AS cell_busy, c.kind AS cell_kind, c.seq AS cell_seq, c.sub AS cell_sub
FROM tg ASOF LEFT JOIN c ON tg.key = c.key AND tg.target_x = c.x AND tg.target_y = c.y AND tg.o > c.o
"""

EVALUATE_TICKS_SQL = f"""
WITH en AS ({TICKS_ENRICHED_SQL}),
tc AS ({TICK_TARGET_CELLS_SQL})
SELECT en.key, en.seq, en.sub, en.ts, en.direction, en.head_x, en.head_y, en.tail_x, en.tail_y,
       tc.target_x, tc.target_y, CASE WHEN tc.cell_busy THEN 'ENDED' ELSE 'moved' END AS outcome
FROM en JOIN tc USING (key, seq, sub, ts)
"""

CONFLICT_REPORT_SQL = f"""
SELECT key, seq, sub, ts, target_x, target_y, cell_kind AS hit_kind, cell_seq AS hit_seq, cell_sub AS hit_sub
FROM ({TICK_TARGET_CELLS_SQL}) WHERE cell_busy
"""


_TICK, _DIRECTION, _ENTRY = 0, 1, 2
#: At equal order a tick comes first, so that it doesn't see its own effects.
_ORDER = ["seq", "sub", "_side", "ts", "x", "y", "busy", "kind", "direction"]
_ENRICHED = ["key", "seq", "sub", "ts", "direction", "head_x", "head_y", "tail_x", "tail_y"]


def _tagged(ticks: DataFrame, directions: DataFrame, entries: DataFrame) -> DataFrame:
    """Ticks and the state rows they look up, in one frame."""
    env = ["key", "seq", "sub", "ts"]
    rows = ticks.select(*env, F.lit(_TICK).alias("_side"))
    rows = rows.unionByName(directions.select(*env, "direction", F.lit(_DIRECTION).alias("_side")), allowMissingColumns=True)
    return rows.unionByName(entries.select(*env, "x", "y", "busy", "kind", F.lit(_ENTRY).alias("_side")), allowMissingColumns=True)


def _enriched(rows: DataFrame, width: float) -> DataFrame:
    """Distinct entries, and the ticks that have a direction, a head and a tail, with these."""
    tick, entry = F.col("_side") == _TICK, F.col("_side") == _ENTRY
    snake = entry & F.coalesce(F.col("kind") == "SNAKE", F.lit(False))
    add, cell = snake & F.col("busy"), F.struct("x", "y")
    added, removed = F.when(add, 1).otherwise(0), F.when(snake & ~F.col("busy"), 1).otherwise(0)
    seen = ordered_scan(
        rows, ["key"], _ORDER,
        [
            Running("_dir", "last", F.when(F.col("_side") == _DIRECTION, F.struct("direction"))),
            Running("_head", "last", F.when(add, cell)),
            Running("_adds", "sum", added),
            Running("_removed", "sum", removed),
            Running("_unmet", "maxsum", removed - added),
        ],
        width=width, dedupe=True,
    )
    # removals from an empty queue take nothing, see operators.queue
    popped = F.col("_removed") - F.greatest(F.lit(0), F.col("_unmet"))
    known = F.col("_dir.direction").isNotNull() & F.col("_head").isNotNull() & (popped < F.col("_adds"))
    # A tick stands behind the cell that is oldest in the queue; other rows only spread over the ranks.
    ranked = seen.filter(entry | (tick & known)).withColumn("_rank", F.when(tick, popped + 1).otherwise(F.col("_adds")))
    ranks = width if math.isinf(width) else float(DEFAULT_ROWS_PER_BUCKET // 8)
    found = ordered_scan(
        ranked, ["key"], ["_rank", F.when(add, 0).otherwise(1)], [Running("_tail", "last", F.when(add, cell))], width=ranks
    )
    return found.select(
        "key", "seq", "sub", "ts", "_side", "x", "y", "busy", "kind", F.col("_dir.direction").alias("direction"),
        F.col("_head.x").alias("head_x"), F.col("_head.y").alias("head_y"),
        F.col("_tail.x").alias("tail_x"), F.col("_tail.y").alias("tail_y"),
    )


def ticks_enriched(ticks: DataFrame, directions: DataFrame, entries: DataFrame) -> DataFrame:
    """Each distinct tick with direction, head and tail as of its arrival.

    Ticks lacking any of the three (no earlier row, a deleted direction, an empty
    queue) drop, as an inner stream-table join drops them.
    """
    rows = _tagged(ticks, directions, entries.filter(F.col("kind") == "SNAKE"))
    return by_key_size(rows, _enriched, session_width(rows)).filter(F.col("_side") == _TICK).select(*_ENRICHED)


def _with_target_cell(ticks: DataFrame, directions: DataFrame, entries: DataFrame) -> DataFrame:
    """Enriched ticks with the target cell and its newest entry before the tick (``_cell`` struct)."""
    tick = F.col("_side") == _TICK

    def look(rows: DataFrame, width: float) -> DataFrame:
        aimed = _enriched(rows, width).withColumns({
            "x": F.when(tick, F.col("head_x") + step_dx("direction")).otherwise(F.col("x")),
            "y": F.when(tick, F.col("head_y") + step_dy("direction")).otherwise(F.col("y")),
        })
        newest = Running("_cell", "last", F.when(~tick, F.struct("busy", "kind", "seq", "sub")))
        return ordered_scan(aimed, ["key", "x", "y"], _ORDER[:-1], [newest], width=width).filter(tick)

    rows = _tagged(ticks, directions, entries)
    looked = by_key_size(rows, look, session_width(rows))
    return looked.select(*_ENRICHED, F.col("x").alias("target_x"), F.col("y").alias("target_y"), "_cell")


def tick_target_cells(ticks: DataFrame, directions: DataFrame, entries: DataFrame) -> DataFrame:
    """Each enriched tick with its target cell's newest entry (nulls when unseen)."""
    looked = _with_target_cell(ticks, directions, entries)
    return looked.select(
        "key", "seq", "sub", "ts", "target_x", "target_y",
        F.col("_cell.busy").alias("cell_busy"), F.col("_cell.kind").alias("cell_kind"),
        F.col("_cell.seq").alias("cell_seq"), F.col("_cell.sub").alias("cell_sub"),
    )


def evaluate_ticks(ticks: DataFrame, directions: DataFrame, entries: DataFrame) -> DataFrame:
    """Decide each tick: ``ENDED`` when the target cell is busy, else ``moved``.

    An unseen cell is free.  Conflict is tested before the tail is freed, so moving
    into the tail's cell ends the game.
    """
    looked = _with_target_cell(ticks, directions, entries)
    return looked.select(
        "key", "seq", "sub", "ts", "direction", "head_x", "head_y", "tail_x", "tail_y", "target_x", "target_y",
        F.when(F.coalesce(F.col("_cell.busy"), F.lit(False)), F.lit("ENDED")).otherwise(F.lit("moved")).alias("outcome"),
    )


def conflict_report(ticks: DataFrame, directions: DataFrame, entries: DataFrame) -> DataFrame:
    """Every game end caused by a tick, with the cell hit and the entry occupying it."""
    looked = _with_target_cell(ticks, directions, entries)
    return looked.filter(F.coalesce(F.col("_cell.busy"), F.lit(False))).select(
        "key", "seq", "sub", "ts", "target_x", "target_y",
        F.col("_cell.kind").alias("hit_kind"), F.col("_cell.seq").alias("hit_seq"), F.col("_cell.sub").alias("hit_sub"),
    )


def tick_outputs(evaluated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows a tick job writes: ENDED statuses, and two entries per moved tick --
    the target cell busy SNAKE (sub 0), then the tail cell freed (sub 1)."""
    env = ["key", "seq", "sub", "ts"]
    ended = evaluated.filter(F.col("outcome") == "ENDED").select(*env, F.lit("ENDED").alias("status"))
    moved = evaluated.filter(F.col("outcome") == "moved")
    pair = F.array(
        F.struct(F.col("target_x").alias("x"), F.col("target_y").alias("y"), F.lit(True).alias("busy")),
        F.struct(F.col("tail_x").alias("x"), F.col("tail_y").alias("y"), F.lit(False).alias("busy")),
    )
    staged = moved.select("key", "seq", "sub", "ts", pair.alias("_pair"))
    expanded = flat_map_values(staged, F.col("_pair"), 2, value="e").drop("_pair")
    entries = expanded.select(
        "key", "seq", "sub", "ts", F.col("e.x").alias("x"), F.col("e.y").alias("y"),
        F.col("e.busy").alias("busy"), F.lit("SNAKE").alias("kind"),
    )
    return ended, entries


def write_tick_outputs(evaluated: DataFrame, target: str) -> None:
    """Append ENDED rows to the status log and moves to the entry log under ``target``."""
    ended, entries = tick_outputs(evaluated)
    write_log(ended, os.path.join(target, "status_log"), mode="append")
    write_log(entries, os.path.join(target, "entry_log"), mode="append")

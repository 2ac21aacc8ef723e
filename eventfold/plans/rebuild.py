"""Rebuilding state histories from their causes, and comparing them with the record.

A live system feeds status, direction and board entries back into itself through
topics.  These jobs derive the same histories from the causes alone -- commands,
movement presses, ticks -- as set-based scans, with no loop on the driver.  The drift
jobs compare a rebuilt history with the recorded one and expose races in the live
system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import axis_of, intended_direction, is_admin_key, is_move_key, step_dx, step_dy
from eventfold.operators.scan import Running, deal, ordered_scan
from eventfold.plans.admin import seed_games
from eventfold.schemas import BOARD_HEIGHT, BOARD_WIDTH, DIRECTIONS, SEED_BODY

REBUILD_LIFECYCLE_SQL = """
WITH c AS (SELECT DISTINCT key, seq, sub, ts FROM input_log WHERE value = 'SPACE'),
e AS (SELECT DISTINCT key, seq, sub, ts, status FROM status_log WHERE status IS NULL OR status = 'ENDED'),
m AS (SELECT key, seq, sub, ts, NULL AS status, 1 AS side FROM c
      UNION ALL SELECT key, seq, sub, ts, status, 0 FROM e),
s AS (SELECT *, sum(CASE WHEN side = 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY key ORDER BY seq, sub, side, ts, status ROWS UNBOUNDED PRECEDING) AS session
      FROM m),
n AS (SELECT *, row_number() OVER (PARTITION BY key, session ORDER BY seq, sub, ts) AS k FROM s WHERE side = 1)
SELECT key, seq, 2 * sub AS sub, ts, 'INITIALIZING' AS status, 'command' AS origin FROM n WHERE k = 1
UNION ALL SELECT key, seq, 2 * sub + 1, ts, 'RUNNING', 'command' FROM n WHERE k = 1
UNION ALL SELECT key, seq, sub, ts, CASE WHEN k % 2 = 0 THEN 'PAUSED' ELSE 'RUNNING' END, 'command'
          FROM n WHERE k > 1
UNION ALL SELECT key, seq, sub, ts, status, 'end' FROM e
"""

# Sequential definition: a recursive fold over each key's seeds and kept moves.
REBUILD_DIRECTIONS_SQL = """
WITH RECURSIVE so AS (SELECT key, status, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM status_log),
seeds AS (SELECT DISTINCT key, seq, sub, ts FROM status_log WHERE status = 'INITIALIZING'),
first_seed AS (SELECT key, min(CAST(seq AS HUGEINT) * 4294967296 + sub) AS fo FROM seeds GROUP BY key),
mv AS (SELECT DISTINCT key, seq, sub, ts, value, CAST(seq AS HUGEINT) * 4294967296 + sub AS o
       FROM input_log WHERE value IN ('UP', 'DOWN', 'LEFT', 'RIGHT')),
kept AS (SELECT mv.key, mv.seq, mv.sub, mv.ts, mv.value
         FROM mv ASOF JOIN so ON mv.key = so.key AND mv.o > so.o
         JOIN first_seed f ON f.key = mv.key
         WHERE so.status = 'RUNNING' AND mv.o >= f.fo),
r AS (SELECT key, seq, sub, ts, 'seed' AS source, 'NORTH' AS intended, 0 AS side FROM seeds
      UNION ALL
      SELECT key, seq, sub, ts, 'move',
             CASE value WHEN 'UP' THEN 'NORTH' WHEN 'DOWN' THEN 'SOUTH' WHEN 'RIGHT' THEN 'EAST' ELSE 'WEST' END, 1
      FROM kept),
o AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq, sub, side, ts, intended) AS i FROM r),
f(key, i, seq, sub, ts, source, accepted, direction) AS (
  SELECT key, i, seq, sub, ts, source, true, 'NORTH' FROM o WHERE i = 1
  UNION ALL
  SELECT o.key, o.i, o.seq, o.sub, o.ts, o.source,
         o.source = 'seed' OR (f.direction, o.intended) NOT IN
           (('NORTH', 'SOUTH'), ('SOUTH', 'NORTH'), ('EAST', 'WEST'), ('WEST', 'EAST')),
         CASE WHEN o.source = 'seed' THEN 'NORTH'
              WHEN (f.direction, o.intended) IN (('NORTH', 'SOUTH'), ('SOUTH', 'NORTH'), ('EAST', 'WEST'), ('WEST', 'EAST'))
              THEN f.direction ELSE o.intended END
  FROM f JOIN o ON o.key = f.key AND o.i = f.i + 1)
SELECT key, seq, sub, ts, source, accepted, direction FROM f
"""

REBUILD_PATHS_SQL = """
WITH t AS (SELECT DISTINCT key, seq, sub, ts, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM tick_log),
i AS (SELECT key, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM (SELECT DISTINCT * FROM status_log)
      WHERE status = 'INITIALIZING'),
d AS (SELECT key, direction, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM direction_log),
tn AS (SELECT t.*, (SELECT count(*) FROM i WHERE i.key = t.key AND i.o < t.o) AS session FROM t),
td AS (SELECT tn.*, d.direction FROM tn ASOF LEFT JOIN d ON tn.key = d.key AND tn.o > d.o),
k AS (SELECT *, row_number() OVER w AS step,
             10 + sum(CASE direction WHEN 'EAST' THEN 1 WHEN 'WEST' THEN -1 ELSE 0 END) OVER w AS x,
             4 + sum(CASE direction WHEN 'NORTH' THEN 1 WHEN 'SOUTH' THEN -1 ELSE 0 END) OVER w AS y
      FROM td WHERE session > 0 AND direction IN ('NORTH', 'SOUTH', 'EAST', 'WEST')
      WINDOW w AS (PARTITION BY key, session ORDER BY seq, sub, ts ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *,
        CASE WHEN step - 1 <= 0 THEN 10 ELSE lag(x, 1) OVER v END AS x1,
        CASE WHEN step - 1 <= 0 THEN 4 + step - 1 ELSE lag(y, 1) OVER v END AS y1,
        CASE WHEN step - 2 <= 0 THEN 10 ELSE lag(x, 2) OVER v END AS x2,
        CASE WHEN step - 2 <= 0 THEN 4 + step - 2 ELSE lag(y, 2) OVER v END AS y2,
        CASE WHEN step - 3 <= 0 THEN 10 ELSE lag(x, 3) OVER v END AS x3,
        CASE WHEN step - 3 <= 0 THEN 4 + step - 3 ELSE lag(y, 3) OVER v END AS y3
      FROM k WINDOW v AS (PARTITION BY key, session ORDER BY step)),
c AS (SELECT *, (x IN (0, 22) OR y IN (0, 16) OR (x = x1 AND y = y1) OR (x = x2 AND y = y2)
                 OR (x = x3 AND y = y3)) AS conflict FROM p),
fc AS (SELECT key, session, min(step) AS first_step FROM c WHERE conflict GROUP BY ALL)
SELECT c.key, c.seq, c.sub, c.ts, CAST(c.session AS INT) AS session, CAST(c.step AS INT) AS step,
       CAST(c.x AS INT) AS x, CAST(c.y AS INT) AS y, c.conflict
FROM c LEFT JOIN fc USING (key, session)
WHERE fc.first_step IS NULL OR c.step <= fc.first_step
"""

STATUS_DRIFT_SQL = f"""
WITH rec AS (SELECT DISTINCT key, seq, sub, status FROM status_log
             WHERE status IN ('INITIALIZING', 'PAUSED', 'RUNNING', 'STARTED')),
reb AS (SELECT key, seq, sub, status FROM ({REBUILD_LIFECYCLE_SQL}) WHERE origin = 'command')
SELECT coalesce(rec.key, reb.key) AS key, coalesce(rec.seq, reb.seq) AS seq, coalesce(rec.sub, reb.sub) AS sub,
       rec.status AS recorded, reb.status AS rebuilt
FROM rec FULL OUTER JOIN reb ON rec.key = reb.key AND rec.seq = reb.seq AND rec.sub = reb.sub
WHERE rec.status IS DISTINCT FROM reb.status
"""

DIRECTION_DRIFT_SQL = f"""
WITH rec AS (SELECT DISTINCT key, seq, sub, direction FROM direction_log WHERE direction IS NOT NULL),
reb AS (SELECT key, seq, sub, direction FROM ({REBUILD_DIRECTIONS_SQL}) WHERE accepted)
SELECT coalesce(rec.key, reb.key) AS key, coalesce(rec.seq, reb.seq) AS seq, coalesce(rec.sub, reb.sub) AS sub,
       rec.direction AS recorded, reb.direction AS rebuilt
FROM rec FULL OUTER JOIN reb ON rec.key = reb.key AND rec.seq = reb.seq AND rec.sub = reb.sub
WHERE rec.direction IS DISTINCT FROM reb.direction
"""


def rebuild_lifecycle(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each game's status history from SPACE commands and end events alone.

    A command's session is the number of ends (ENDED or a delete) at or before it;
    within a session the first command yields INITIALIZING (sub 2s) and RUNNING
    (sub 2s + 1), even commands PAUSED and later odd ones RUNNING (sub s).  Ends keep
    their own row.  Two scans: one numbers sessions per key, one numbers commands per
    (key, session).
    """
    commands = inputs.filter(is_admin_key("value")).select("key", "seq", "sub", "ts").distinct()
    ends = statuses.filter(F.col("status").isNull() | (F.col("status") == "ENDED")).distinct()
    rows = ends.withColumn("_side", F.lit(0)).unionByName(
        commands.withColumn("_side", F.lit(1)), allowMissingColumns=True
    )
    sessions = ordered_scan(
        rows, ["key"], ["seq", "sub", "_side", "ts", "status"],
        [Running("_session", "sum", F.when(F.col("_side") == 0, 1).otherwise(0))],
    )
    cmds = sessions.filter(F.col("_side") == 1).drop("_side", "status")
    numbered = ordered_scan(cmds, ["key", "_session"], ["seq", "sub", "ts"], [Running("_n", "sum", F.lit(1))])
    n = F.col("_n")
    outs = F.when(
        n == 1,
        F.array(
            F.struct(F.lit("INITIALIZING").alias("status"), (F.col("sub") * 2).alias("sub")),
            F.struct(F.lit("RUNNING").alias("status"), (F.col("sub") * 2 + 1).alias("sub")),
        ),
    ).otherwise(
        F.array(F.struct(F.when(n % 2 == 0, F.lit("PAUSED")).otherwise(F.lit("RUNNING")).alias("status"), F.col("sub").alias("sub")))
    )
    rebuilt = numbered.select("key", "seq", "ts", F.explode(outs).alias("o")).select(
        "key", "seq", F.col("o.sub").alias("sub"), "ts", F.col("o.status").alias("status"), F.lit("command").alias("origin")
    )
    return rebuilt.unionByName(ends.select("key", "seq", "sub", "ts", "status", F.lit("end").alias("origin")))


def rebuild_directions(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each game's direction history from its movement presses.

    Moves count when made while RUNNING, at or after the key's first seed.  A seed
    (INITIALIZING) sets NORTH; a move is accepted unless it reverses the current
    direction, and then becomes current.  Rows form runs that start at a seed or where the
    axis (north-south or east-west) changes; a change of axis is always accepted and a move
    on the same axis never changes the direction, so the direction after any row is the
    first direction of its run, and a move is accepted exactly when it equals it.

    Rows that don't count stay in place without a direction until the end.  All scans then
    have the same rows in the same order and share one shuffle and one sort.
    """
    rows = (
        statuses.filter(F.col("status") == "INITIALIZING").select("key", "seq", "sub", "ts", F.lit(0).alias("_side"))
        .unionByName(inputs.filter(is_move_key("value")).select("key", "seq", "sub", "ts", "value", F.lit(1).alias("_side")), allowMissingColumns=True)
        .unionByName(statuses.select("key", "seq", "sub", F.struct("status").alias("_st"), F.lit(2).alias("_side")), allowMissingColumns=True)
    )
    order = ["seq", "sub", "_side", "ts", "value", "_st"]
    is_seed = F.col("_side") == 0
    state = ordered_scan(
        rows, ["key"], order,
        [Running("_seeds", "sum", F.when(is_seed, 1).otherwise(0)), Running("_status", "last", F.col("_st"))],
        dedupe=True,
    )
    counts = (F.col("_side") == 1) & (F.col("_seeds") > 0) & (F.col("_status.status") == "RUNNING")
    intended = F.when(is_seed, F.lit("NORTH")).when(counts, intended_direction("value"))
    prev = ordered_scan(
        state.withColumn("_intended", intended), ["key"], order,
        [Running("_prev_axis", "last", axis_of("_intended"), inclusive=False)],
    )
    starts = is_seed | F.col("_prev_axis").isNull() | (axis_of("_intended") != F.col("_prev_axis"))
    runs = ordered_scan(prev, ["key"], order, [Running("direction", "last", F.when(starts, F.col("_intended")))])
    return runs.filter(F.col("_intended").isNotNull()).select(
        "key", "seq", "sub", "ts", F.when(is_seed, F.lit("seed")).otherwise(F.lit("move")).alias("source"),
        (is_seed | (F.col("_intended") == F.col("direction"))).alias("accepted"), "direction",
    )


def rebuild_paths(
    ticks: DataFrame,
    directions: DataFrame,
    statuses: DataFrame,
    order: list[str] | None = None,
    width: int = BOARD_WIDTH,
    height: int = BOARD_HEIGHT,
    bucket_width: float | None = None,
) -> DataFrame:
    """Each session's snake positions and first conflict, from ticks and directions.

    A tick's session counts the INITIALIZING rows before it (session 0 is skipped);
    its direction is the newest one before it (none or a delete skips it).  Kept
    ticks of a session take steps 1, 2, ...; the head starts at the last body cell
    and moves one cell per step.  A step conflicts when it lands on the border or on
    a cell held by one of the previous three steps (the seed body counts as steps
    before 1); rows after a session's first conflict drop.

    Of three cells in a row, one step can only reach the cell of two steps earlier, and
    does so exactly when it reverses the step before, so the previous direction tells.
    ``order`` names the order columns shared by all three inputs (default seq, sub);
    ``bucket_width`` sizes scan buckets on the first of them (measured when omitted).
    """
    order = order or ["seq", "sub"]
    hx, hy = SEED_BODY[-1]
    # copies drop in the shuffle of the first scan
    t = ticks.select("key", *order, "ts")
    inits = statuses.filter(F.col("status") == "INITIALIZING").select("key", *order, "ts")
    dirs = directions.select("key", *order, F.struct("direction").alias("_dir"))
    rows = (
        t.withColumn("_side", F.lit(0))
        .unionByName(inits.withColumn("_side", F.lit(1)), allowMissingColumns=True)
        .unionByName(dirs.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    )
    is_init = (F.col("_side") == 1) & F.col("_dir").isNull()
    scanned = ordered_scan(
        rows, ["key"], [*order, "_side", "ts", "_dir"],
        [
            Running("_session", "sum", F.when(is_init, 1).otherwise(0)),
            Running("_d", "last", F.col("_dir")),
        ],
        width=bucket_width, dedupe=True,
    )
    kept = scanned.filter(
        (F.col("_side") == 0) & (F.col("_session") > 0) & F.col("_d.direction").isin(*DIRECTIONS)
    ).select("key", *order, "ts", "_session", F.col("_d.direction").alias("_direction"))
    stepped = ordered_scan(
        kept, ["key", "_session"], [*order, "ts"],
        [
            Running("_step", "sum", F.lit(1)),
            Running("_sx", "sum", step_dx("_direction")),
            Running("_sy", "sum", step_dy("_direction")),
            Running("_before", "last", F.col("_direction"), inclusive=False),
        ],
        width=bucket_width,
    ).withColumns({"x": F.col("_sx") + hx, "y": F.col("_sy") + hy, "_before": F.coalesce("_before", F.lit("NORTH"))})
    on_border = F.col("x").isin(0, width - 1) | F.col("y").isin(0, height - 1)
    reverses = (step_dx("_direction") + step_dx("_before") == 0) & (step_dy("_direction") + step_dy("_before") == 0)
    kept_rows = ordered_scan(
        stepped.withColumn("conflict", on_border | reverses), ["key", "_session"], [*order, "ts"],
        [Running("_conflicts", "sum", F.col("conflict").cast("int"), inclusive=False)],
        width=bucket_width,
    ).filter(F.col("_conflicts") == 0)
    return kept_rows.select(
        "key", *order, "ts", F.col("_session").cast("int").alias("session"), F.col("_step").cast("int").alias("step"),
        F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "conflict",
    )


def status_drift(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Recorded status rows that disagree with the history rebuilt from commands.

    One row per (key, seq, sub) on either side whose statuses differ or that one side
    lacks; matching rows give none.
    """
    recorded = (
        statuses.filter(F.col("status").isin("INITIALIZING", "PAUSED", "RUNNING", "STARTED"))
        .select("key", "seq", "sub", F.col("status").alias("recorded"))
        .distinct()
    )
    rebuilt = (
        rebuild_lifecycle(inputs, statuses)
        .filter(F.col("origin") == "command")
        .select("key", "seq", "sub", F.col("status").alias("rebuilt"))
    )
    both = recorded.join(rebuilt, on=["key", "seq", "sub"], how="full_outer")
    return both.filter(~F.col("recorded").eqNullSafe(F.col("rebuilt"))).select("key", "seq", "sub", "recorded", "rebuilt")


def direction_drift(inputs: DataFrame, statuses: DataFrame, directions: DataFrame) -> DataFrame:
    """Recorded direction rows that disagree with the history rebuilt from presses."""
    recorded = (
        directions.filter(F.col("direction").isNotNull())
        .select("key", "seq", "sub", F.col("direction").alias("recorded"))
        .distinct()
    )
    rebuilt = (
        rebuild_directions(inputs, statuses)
        .filter("accepted")
        .select("key", "seq", "sub", F.col("direction").alias("rebuilt"))
    )
    both = recorded.join(rebuilt, on=["key", "seq", "sub"], how="full_outer")
    return both.filter(~F.col("recorded").eqNullSafe(F.col("rebuilt"))).select("key", "seq", "sub", "recorded", "rebuilt")


def implied_entries(ticks: DataFrame, directions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Board entries implied by seeds and rebuilt paths.

    Every INITIALIZING row implies its seed entries; every non-conflicting step
    implies its head cell busy (sub 0) and the freed tail cell -- the cell of the step
    a body's length earlier, or a seed cell -- not busy (sub 1).
    """
    n = len(SEED_BODY)
    seeds = (
        seed_games(statuses)
        .filter(F.col("log") == "entry")
        .select("key", "seq", "sub", "x", "y", "busy", "kind")
    )
    every_step = rebuild_paths(ticks, directions, statuses)
    paths = every_step.filter(~F.col("conflict"))
    heads = paths.select("key", "seq", F.lit(0).cast("bigint").alias("sub"), "x", "y", F.lit(True).alias("busy"), F.lit("SNAKE").alias("kind"))
    all_steps = every_step.select(
        "key", "session", "step", F.col("x").alias("tx"), F.col("y").alias("ty")
    )
    freed = paths.select("key", "seq", "session", (F.col("step") - n).alias("step")).join(
        all_steps, on=["key", "session", "step"], how="left"
    )
    seed_x = F.element_at(F.array(*[F.lit(x) for x, _ in SEED_BODY]), (F.col("step") + n).cast("int"))
    seed_y = F.element_at(F.array(*[F.lit(y) for _, y in SEED_BODY]), (F.col("step") + n).cast("int"))
    tails = freed.select(
        "key", "seq", F.lit(1).cast("bigint").alias("sub"),
        F.when(F.col("step") <= 0, seed_x).otherwise(F.col("tx")).alias("x"),
        F.when(F.col("step") <= 0, seed_y).otherwise(F.col("ty")).alias("y"),
        F.lit(False).alias("busy"), F.lit("SNAKE").alias("kind"),
    )
    return seeds.unionByName(heads).unionByName(tails)


def entry_drift(entries: DataFrame, ticks: DataFrame, directions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Recorded board entries compared with the entries implied by seeds and paths.

    One row per (key, seq, sub) where the two disagree: ``drift`` is ``unexplained``
    (recorded, not implied), ``missing`` (implied, not recorded) or ``different``
    (both, with another cell, flag or kind).  Rebuilt sessions start clean, so a
    restart that left the old body on the board shows up here.
    """
    cols = ["x", "y", "busy", "kind"]
    recorded = deal(entries.select("key", "seq", "sub", *[F.col(c).alias(f"recorded_{c}") for c in cols]), "key", "seq", "sub").distinct()
    implied = implied_entries(ticks, directions, statuses).select(
        "key", "seq", "sub", *[F.col(c).alias(f"rebuilt_{c}") for c in cols]
    )
    both = recorded.join(implied, on=["key", "seq", "sub"], how="full_outer")
    rec_missing = F.col("recorded_x").isNull() & F.col("recorded_kind").isNull()
    reb_missing = F.col("rebuilt_x").isNull() & F.col("rebuilt_kind").isNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"recorded_{c}").eqNullSafe(F.col(f"rebuilt_{c}"))
    drift = (
        F.when(rec_missing, F.lit("missing"))
        .when(reb_missing, F.lit("unexplained"))
        .when(~same, F.lit("different"))
    )
    return both.withColumn("drift", drift).filter(F.col("drift").isNotNull())


HEARTBEAT_ORDER = ["_t", "_seq", "_sub"]
_AFTER_STATE = 9223372036854775807


def paths_from_heartbeats(
    statuses: DataFrame, directions: DataFrame, period_ms: int = 500, time_width: float | None = None
) -> DataFrame:
    """The path rebuild driven by heartbeats generated from status intervals.

    Generated heartbeats have no arrival order, so every row is ordered by event time
    (microseconds), then by ``(seq, sub)``; a heartbeat sorts after status and
    direction rows of the same instant, so it sees a direction set at that instant.
    ``time_width`` sizes scan buckets in microseconds (measured when omitted).
    """
    from eventfold.plans.heartbeats import heartbeats

    def timed(df: DataFrame) -> DataFrame:
        return df.withColumns({"_t": F.unix_micros("ts"), "_seq": F.col("seq"), "_sub": F.col("sub")})

    beats = heartbeats(statuses, period_ms).select(
        "key", F.col("tick_ts").alias("ts"), F.unix_micros("tick_ts").alias("_t"),
        F.lit(_AFTER_STATE).alias("_seq"), F.lit(0).cast("bigint").alias("_sub"),
    )
    paths = rebuild_paths(
        beats, timed(directions), timed(statuses.distinct()), order=HEARTBEAT_ORDER, bucket_width=time_width
    )
    return paths.select("key", F.col("ts").alias("tick_ts"), "session", "step", "x", "y", "conflict")

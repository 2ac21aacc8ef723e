"""Key presses judged as one log and traced to what came of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import intended_direction, is_admin_key, is_move_key, next_status
from eventfold.operators.lookup import State, lookup_asof
from eventfold.operators.scan import Running, ordered_scan
from eventfold.plans.admin import STATUS_TRANSITIONS_SQL
from eventfold.plans.moves import VALIDATE_MOVES_SQL, move_verdict

STATUS_CHANGES = ["INITIALIZING", "PAUSED", "RUNNING"]

JUDGED_PRESSES_SQL = f"""
SELECT key, seq, sub, ts, value, verdict AS outcome, intended FROM ({VALIDATE_MOVES_SQL})
UNION ALL
SELECT key, seq, sub, ts, 'SPACE', outcome, NULL FROM ({STATUS_TRANSITIONS_SQL})
UNION ALL
SELECT DISTINCT key, seq, sub, ts, value, 'dead_letter', NULL FROM input_log
WHERE value IS NULL OR value NOT IN ('UP', 'DOWN', 'LEFT', 'RIGHT', 'SPACE')
"""

PRESS_TRACE_SQL = f"""
WITH p AS (SELECT *, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM ({JUDGED_PRESSES_SQL})),
t AS (SELECT DISTINCT key, seq, sub, ts, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM tick_log),
a AS (SELECT key, o FROM p WHERE outcome = 'accepted'),
hit AS (SELECT a.key, a.o, t.seq, t.sub, t.ts, t.o AS tick_o FROM a ASOF JOIN t ON a.key = t.key AND a.o < t.o),
later AS (SELECT a.key, a.o, b.o AS next_o FROM a ASOF JOIN a b ON a.key = b.key AND a.o < b.o)
SELECT p.key, p.seq, p.sub, p.ts, p.value, p.outcome,
       CASE WHEN outcome = 'accepted' THEN EXISTS (
              FROM direction_log d WHERE (d.key, d.seq, d.sub, d.direction) = (p.key, p.seq, p.sub, p.intended))
            WHEN outcome IN ('INITIALIZING', 'PAUSED', 'RUNNING') THEN EXISTS (
              FROM status_log s WHERE (s.key, s.seq, s.sub, s.status) = (p.key, p.seq, p.sub, p.outcome)) END AS recorded,
       hit.seq AS tick_seq, hit.sub AS tick_sub, hit.ts AS tick_ts,
       CASE WHEN hit.o IS NOT NULL THEN coalesce(next_o < tick_o, false) END AS overridden
FROM p LEFT JOIN hit USING (key, o) LEFT JOIN later USING (key, o)
"""


def judged_presses(inputs: DataFrame, statuses: DataFrame, directions: DataFrame) -> DataFrame:
    """Every distinct press with its ``outcome``, all judged in one scan.

    Movement keys get the verdict on moves, SPACE the status it leads to or ``illegal``, and
    anything else ``dead_letter``.  ``intended`` is the direction of a movement key and
    ``prior_status`` the status the press found.
    """
    seen = lookup_asof(
        inputs,
        ["key"],
        [State("_st", statuses, {"status": "status"}), State("_dir", directions, {"direction": "direction"})],
    )
    status, intended = F.col("_st.status"), intended_direction("value")
    outcome = (
        F.when(is_move_key("value"), move_verdict(status, F.col("_dir.direction"), intended))
        .when(is_admin_key("value"), next_status(status))
        .otherwise(F.lit("dead_letter"))
    )
    return seen.select(
        "key", "seq", "sub", "ts", "value", outcome.alias("outcome"), intended.alias("intended"), status.alias("prior_status")
    )


def press_trace(inputs: DataFrame, statuses: DataFrame, directions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each distinct press with its outcome, whether the logs hold it, and the tick that used it.

    ``recorded`` tells whether an accepted move or a status change stands in its log under the
    press's order; it is null for presses that change nothing.  An accepted move is carried out
    by the game's next tick, and is ``overridden`` when another accepted move comes before that
    tick.  The tick's columns and ``overridden`` are null where no tick follows.
    """
    judged = judged_presses(inputs, statuses, directions)
    accepted = F.col("outcome") == "accepted"
    effect = F.when(accepted, F.col("intended")).when(F.col("outcome").isin(STATUS_CHANGES), F.col("outcome"))
    written = (
        statuses.select("key", "seq", "sub", F.col("status").alias("effect"))
        .unionByName(directions.select("key", "seq", "sub", F.col("direction").alias("effect")))
        .distinct()
        .withColumn("_written", F.lit(True))
    )
    presses = judged.withColumn("effect", effect).join(written, ["key", "seq", "sub", "effect"], "left")

    # Backwards in order, the last tick seen is the next one; presses come before ticks of equal order.
    rows = presses.withColumn("_side", F.lit(0)).unionByName(
        ticks.select("key", "seq", "sub", "ts", F.lit(1).alias("_side")), allowMissingColumns=True
    )
    scanned = ordered_scan(
        rows.withColumns({"_nseq": -F.col("seq"), "_nsub": -F.col("sub")}),
        ["key"],
        ["_nseq", "_nsub", "_side"],
        [
            Running("_tick", "last", F.when(F.col("_side") == 1, F.struct("seq", "sub", "ts"))),
            Running("_move", "last", F.when(accepted, F.struct("seq", "sub")), inclusive=False),
        ],
    ).filter(F.col("_side") == 0)
    tick = F.when(F.col("outcome") == "accepted", F.col("_tick"))
    before = F.coalesce(F.col("_move") < F.struct(tick.seq.alias("seq"), tick["sub"].alias("sub")), F.lit(False))
    return scanned.select(
        "key", "seq", "sub", "ts", "value", "outcome",
        F.when(F.col("effect").isNotNull(), F.coalesce("_written", F.lit(False))).alias("recorded"),
        tick.seq.alias("tick_seq"), tick["sub"].alias("tick_sub"), tick.ts.alias("tick_ts"),
        F.when(tick.isNotNull(), before).alias("overridden"),
    )

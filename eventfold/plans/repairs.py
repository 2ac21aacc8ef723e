"""Repairing garbled key presses so that they can be sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import in_vocabulary, intended_direction, is_admin_key, next_status
from eventfold.operators.lookup import State, lookup_asof
from eventfold.plans.moves import move_verdict
from eventfold.plans.routing import write_dead_letters
from eventfold.schemas import ADMIN_KEYS, MOVE_KEYS
from eventfold.sources.logs import table_path, write_log

#: The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

REPAIR_PRESSES_SQL = f"""
WITH g AS (SELECT DISTINCT key, seq, sub, ts, value, trim(key, '{WHITE_SPACE}') AS game_id,
                  translate(trim(value, '{WHITE_SPACE}'), '{LOWER}', '{UPPER}') AS word,
                  CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM input_log),
p AS (SELECT *, CASE WHEN word IN ('UP', 'DOWN', 'LEFT', 'RIGHT', 'SPACE') THEN word END AS press FROM g
      WHERE game_id <> key OR value IS NULL OR value NOT IN ('UP', 'DOWN', 'LEFT', 'RIGHT', 'SPACE')),
s AS (SELECT key AS id, status, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM status_log),
d AS (SELECT key AS id, direction, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM direction_log)
SELECT p.key, p.seq, p.sub, p.ts, p.value, p.game_id, p.press,
       CASE WHEN press IS NULL THEN 'dead_letter'
            WHEN press = 'SPACE' THEN CASE WHEN status IS NULL OR status = 'ENDED' THEN 'INITIALIZING'
                                           WHEN status = 'RUNNING' THEN 'PAUSED'
                                           WHEN status = 'PAUSED' THEN 'RUNNING' ELSE 'illegal' END
            WHEN status IS NULL THEN 'no_status'
            WHEN status <> 'RUNNING' THEN 'not_running'
            WHEN direction IS NULL THEN 'no_direction'
            WHEN (press, direction) IN (('UP', 'SOUTH'), ('DOWN', 'NORTH'), ('RIGHT', 'WEST'), ('LEFT', 'EAST')) THEN 'reversal'
            ELSE 'accepted' END AS outcome
FROM p ASOF LEFT JOIN s ON p.game_id = s.id AND p.o > s.o
       ASOF LEFT JOIN d ON p.game_id = d.id AND p.o > d.o
"""


def repair_presses(inputs: DataFrame, statuses: DataFrame, directions: DataFrame) -> DataFrame:
    """Every distinct press with a padded game id or an unknown value, repaired where that is safe.

    ``game_id`` is the key without white space around it.  ``press`` is the value without white
    space around it and with the letters a-z in upper case, if that gives a known press; anything
    else stays unroutable (null).  ``outcome`` tells what the repaired press would have done when it
    arrived: the verdict on a move, the next status for SPACE, or ``dead_letter``.  Repaired presses
    don't affect each other.
    """
    words = MOVE_KEYS + ADMIN_KEYS
    game_id = F.btrim("key", F.lit(WHITE_SPACE))
    word = F.translate(F.btrim("value", F.lit(WHITE_SPACE)), LOWER, UPPER)
    garbled = inputs.filter((game_id != F.col("key")) | ~in_vocabulary("value", words)).select(
        game_id.alias("key"), "seq", "sub", "ts", "value", F.col("key").alias("written_key"),
        F.when(word.isin(*words), word).alias("press"),
    )
    seen = lookup_asof(
        garbled, ["key"],
        [State("_st", statuses, {"status": "status"}), State("_dir", directions, {"direction": "direction"})],
    )
    status, press = F.col("_st.status"), F.col("press")
    outcome = (
        F.when(press.isNull(), F.lit("dead_letter"))
        .when(is_admin_key(press), next_status(status))
        .otherwise(move_verdict(status, F.col("_dir.direction"), intended_direction(press)))
    )
    return seen.select(
        F.col("written_key").alias("key"), "seq", "sub", "ts", "value", F.col("key").alias("game_id"), "press",
        outcome.alias("outcome"),
    )


def write_repairs(repaired: DataFrame, target: str) -> None:
    """Write the repaired presses as an input log under their game's id, and the others as dead letters."""
    again = repaired.filter(F.col("press").isNotNull())
    write_log(again.select(F.col("game_id").alias("key"), "seq", "sub", "ts", F.col("press").alias("value")), table_path(target, "input_log"))
    letters = repaired.filter(F.col("press").isNull()).select(
        F.lit("route").alias("stage"), "key", "seq", "sub", "ts", F.col("value").alias("payload"), F.lit(None).cast("string").alias("detail")
    )
    write_dead_letters(letters, f"{target}/dead_letters")

"""Routing raw key presses and gathering dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import is_admin_key, is_move_key, next_status
from eventfold.operators.lookup import State, lookup_asof
from eventfold.operators.transforms import branch, merge_logs
from eventfold.sources.logs import write_log

ROUTE_INPUT_SQL = """
SELECT DISTINCT key, seq, sub, ts, value,
       CASE WHEN value IN ('UP', 'DOWN', 'LEFT', 'RIGHT') THEN 'movement'
            WHEN value = 'SPACE' THEN 'admin'
            ELSE 'dead_letter' END AS route
FROM input_log
"""


def route_input(inputs: DataFrame) -> DataFrame:
    """Tag every distinct key press with its route.

    Arrow keys (exactly UP, DOWN, LEFT, RIGHT) go to ``movement``, exactly SPACE to
    ``admin`` and everything else -- other case, padding, null, empty, other text --
    to ``dead_letter``.  Exact repeats of a row count once.
    """
    rules = [("movement", is_move_key("value")), ("admin", is_admin_key("value"))]
    return branch(inputs.distinct(), rules, "dead_letter")


def write_routes(routed: DataFrame, target: str) -> None:
    """Write each route as its own log under ``target/route=<name>``.

    The output is replaced on a rerun rather than appended to.
    """
    write_log(routed, target, partition_by=["route"], mode="overwrite")


DEAD_LETTERS_SQL = """
WITH inp AS (SELECT DISTINCT key, seq, sub, ts, value,
                    CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM input_log),
s AS (SELECT key, status, CAST(seq AS HUGEINT) * 4294967296 + sub AS o FROM status_log),
cmd AS (SELECT inp.key, inp.seq, inp.sub, inp.ts, s.status AS prior
        FROM inp ASOF LEFT JOIN s ON inp.key = s.key AND inp.o > s.o
        WHERE inp.value = 'SPACE')
SELECT 'route' AS stage, key, seq, sub, ts, value AS payload, CAST(NULL AS VARCHAR) AS detail
FROM inp WHERE value IS NULL OR value NOT IN ('UP', 'DOWN', 'LEFT', 'RIGHT', 'SPACE')
UNION ALL
SELECT 'admin', key, seq, sub, ts, 'SPACE', prior FROM cmd WHERE prior IN ('INITIALIZING', 'STARTED')
"""


def command_outcomes(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each distinct SPACE press with the status it found and the outcome.

    ``prior_status`` is the newest status row of the key strictly before the press
    (null when none or a delete); ``outcome`` follows ``next_status``.
    """
    commands = inputs.filter(is_admin_key("value"))
    seen = lookup_asof(commands, ["key"], [State("_st", statuses, {"status": "status"})])
    return seen.select(
        "key", "seq", "sub", "ts", "value",
        F.col("_st.status").alias("prior_status"),
        next_status(F.col("_st.status")).alias("outcome"),
    )


def dead_letters(inputs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Unroutable presses and illegal admin commands in one log with one schema.

    Stage ``route`` keeps the raw value as payload; stage ``admin`` holds SPACE
    commands that found the game INITIALIZING or STARTED, with that status as detail.
    """
    unroutable = (
        route_input(inputs)
        .filter(F.col("route") == "dead_letter")
        .select(
            F.lit("route").alias("stage"), "key", "seq", "sub", "ts",
            F.col("value").alias("payload"), F.lit(None).cast("string").alias("detail"),
        )
    )
    illegal = (
        command_outcomes(inputs, statuses)
        .filter(F.col("outcome") == "illegal")
        .select(
            F.lit("admin").alias("stage"), "key", "seq", "sub", "ts",
            F.col("value").alias("payload"), F.col("prior_status").alias("detail"),
        )
    )
    return merge_logs(unroutable, illegal)


def write_dead_letters(letters: DataFrame, target: str, mode: str = "append") -> None:
    """Append dead letters (both stages, one schema) to the dead-letter log."""
    write_log(letters, target, mode=mode)

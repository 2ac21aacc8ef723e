"""Publishing everything the game's jobs write, as messages in their topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import END_MESSAGE, cell_message, is_admin_key, is_move_key
from eventfold.operators.transforms import merge_logs
from eventfold.plans.admin import SEED_GAMES_SQL, derived_status_log_sql, seed_games
from eventfold.plans.heartbeats import HEARTBEATS_SQL, heartbeats
from eventfold.plans.moves import DIRECTION_UPDATES_SQL
from eventfold.plans.presses import STATUS_CHANGES, judged_presses
from eventfold.plans.routing import DEAD_LETTERS_SQL, ROUTE_INPUT_SQL
from eventfold.plans.ticks import EVALUATE_TICKS_SQL, evaluate_ticks
from eventfold.sources.logs import write_log
from eventfold.sources.raw import entry_payload

MESSAGE = "msg_key string, ts timestamp, payload string, topic string"

PUBLISH_TOPICS_SQL = f"""
WITH statuses AS ({derived_status_log_sql()}),
seeds AS ({SEED_GAMES_SQL}),
evaluated AS ({EVALUATE_TICKS_SQL}),
cells AS (
  SELECT key, ts, x, y, busy, kind FROM seeds WHERE log = 'entry'
  UNION ALL SELECT key, ts, target_x, target_y, true, 'SNAKE' FROM evaluated WHERE outcome = 'moved'
  UNION ALL SELECT key, ts, tail_x, tail_y, false, 'SNAKE' FROM evaluated WHERE outcome = 'moved')
SELECT 'game_status' AS topic, key AS msg_key, ts, '{{"type":"' || status || '"}}' AS payload FROM statuses
UNION ALL SELECT 'head_direction', key, ts, '{{"type":"' || direction || '"}}' FROM seeds WHERE log = 'direction'
UNION ALL SELECT 'head_direction', key, ts, '{{"type":"' || direction || '"}}' FROM ({DIRECTION_UPDATES_SQL})
UNION ALL SELECT 'game_table_entries', key, ts,
  '{{"position":{{"x":' || x || ',"y":' || y || '}},"busy":' || busy || ',"type":"' || kind || '"}}' FROM cells
UNION ALL SELECT 'game_ticks', key, tick_ts, '{{"occuredAt":' || epoch_ms(tick_ts) || '}}' FROM ({HEARTBEATS_SQL})
UNION ALL SELECT CASE route WHEN 'admin' THEN 'game_admin_commands' ELSE 'movement_commands' END, key, ts, '{{"type":"' || value || '"}}'
  FROM ({ROUTE_INPUT_SQL}) WHERE route <> 'dead_letter'
UNION ALL SELECT 'Illegal_arguments_topic', key, ts, payload FROM ({DEAD_LETTERS_SQL})
UNION ALL SELECT 'game_output', key, ts,
  x || '-' || y || '-' || CASE WHEN NOT busy THEN 'BLACK' WHEN kind = 'SNAKE' THEN 'GREEN' ELSE 'WHITE' END FROM cells
UNION ALL SELECT 'game_output', key, ts, '0-0-RED' FROM statuses WHERE status = 'ENDED'
"""


def _type(value: str | Column) -> Column:
    return F.to_json(F.struct((F.col(value) if isinstance(value, str) else value).alias("type")))


def _messages(rows: DataFrame, *rules: tuple[str, Column, Column], ts: str = "ts") -> DataFrame:
    """The messages each row causes: one of every (topic, condition, payload) whose condition holds.

    All come from one pass over the rows, so the job behind them runs once.
    """
    made = F.array(*(F.when(cond, F.struct(F.lit(topic).alias("topic"), payload.alias("payload"))) for topic, cond, payload in rules))
    each = rows.select(F.col("key").alias("msg_key"), F.col(ts).alias("ts"), F.explode(F.array_compact(made)).alias("m"))
    return each.select("m.topic", "msg_key", "ts", "m.payload")


def _cell(x: str | Column, y: str | Column, busy: Column, kind: Column, cond: Column) -> list[tuple[str, Column, Column]]:
    """A board entry and what the display shows for it."""
    return [
        ("game_table_entries", cond, entry_payload(F.col(x), F.col(y), busy, kind)),
        ("game_output", cond, cell_message(x, y, busy, kind)),
    ]


def topic_messages(
    inputs: DataFrame, statuses: DataFrame, directions: DataFrame, entries: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Every message that routing, judging, seeding, ticking and display write, by topic.

    Each event is judged against the recorded logs.  Payloads are JSON, but plain text for the
    display and for dead letters.  Equal messages all stay.
    """
    outcome, log, yes = F.col("outcome"), F.col("log"), F.lit(True)
    pressed = _messages(
        judged_presses(inputs, statuses, directions),
        ("movement_commands", is_move_key("value"), _type("value")),
        ("game_admin_commands", is_admin_key("value"), _type("value")),
        ("head_direction", outcome == "accepted", _type("intended")),
        ("game_status", outcome.isin(STATUS_CHANGES), _type("outcome")),
        ("Illegal_arguments_topic", outcome.isin("dead_letter", "illegal"), F.col("value")),
    )
    seeded = _messages(
        seed_games(statuses),
        ("game_status", log == "status", _type("status")),
        ("head_direction", log == "direction", _type("direction")),
        *_cell("x", "y", F.col("busy"), F.col("kind"), log == "entry"),
    )
    moved, ended = outcome == "moved", outcome == "ENDED"
    ticked = _messages(
        evaluate_ticks(ticks, directions, entries),
        ("game_status", ended, _type("outcome")),
        ("game_output", ended, F.lit(END_MESSAGE)),
        *_cell("target_x", "target_y", F.lit(True), F.lit("SNAKE"), moved),
        *_cell("tail_x", "tail_y", F.lit(False), F.lit("SNAKE"), moved),
    )
    due = _messages(
        heartbeats(statuses), ("game_ticks", yes, F.to_json(F.struct(F.unix_millis("tick_ts").alias("occuredAt")))), ts="tick_ts"
    )
    return merge_logs(pressed, seeded, ticked, due)


def publish_topics(messages: DataFrame, target: str) -> DataFrame:
    """Write each topic's messages to its own folder of ``target`` and return what was written."""
    write_log(messages, target, partition_by=["topic"])
    written = messages.sparkSession.read.schema(MESSAGE).parquet(target)
    return written.select("topic", "msg_key", "ts", "payload")

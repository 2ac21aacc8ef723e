"""Turning a raw topic backup into typed logs with one common order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.scan import Running, bucket_width, ordered_scan
from eventfold.schemas import LOG_SCHEMAS
from eventfold.sources import raw
from eventfold.sources.logs import table_path, write_log

#: The log that each imported topic becomes.
TOPIC_LOGS = {"game_status": "status", "head_direction": "direction", "game_table_entries": "entry", "game_ticks": "tick"}

IMPORT_TOPICS_SQL = f"""
WITH rows AS (
  SELECT rec_id, topic, game_id, ts AS record_ts, ts, value, NULL AS x, NULL AS y, NULL AS busy, NULL AS kind
  FROM ({raw.DECODE_CHANGELOGS_SQL})
  UNION ALL SELECT rec_id, 'game_ticks', game_id, ts, occurred_at, NULL, NULL, NULL, NULL, NULL FROM ({raw.DECODE_TICKS_SQL})
  UNION ALL SELECT rec_id, topic, game_id, ts, ts, NULL, x, y, busy, kind
  FROM ({raw.DECODE_ENTRIES_SQL}) WHERE topic = 'game_table_entries' AND NOT deleted),
placed AS (SELECT rows.*, kafka_offset, kafka_partition FROM rows JOIN raw_records USING (rec_id)),
reached AS (SELECT *, max(record_ts) OVER (PARTITION BY game_id, topic ORDER BY kafka_offset, kafka_partition) AS reached FROM placed)
SELECT CASE topic WHEN 'game_status' THEN 'status' WHEN 'head_direction' THEN 'direction'
                  WHEN 'game_ticks' THEN 'tick' ELSE 'entry' END AS log,
       game_id AS key,
       row_number() OVER (PARTITION BY game_id ORDER BY reached, topic, kafka_offset, kafka_partition) AS seq,
       0 AS sub, ts, CASE WHEN topic = 'game_status' THEN value END AS status,
       CASE WHEN topic = 'head_direction' THEN value END AS direction, x, y, busy, kind
FROM reached
"""


def import_topics(records: DataFrame) -> DataFrame:
    """Rows of the status, direction, entry and tick logs held in a topic backup, in one order per game.

    Topics keep no common order, only each its own offsets, and record times may run late.  So a
    row's place among the game's other logs is the latest record time that its own log has reached
    by then; ties go by topic name.  ``seq`` numbers a game's rows in that order from 1.  Records
    that can't be decoded and deleted board entries are left out; deleted statuses and directions
    stay as rows without a value.
    """
    changes = raw.decode_changelogs(records, keep_position=True).withColumn("at", F.col("ts"))
    beats = raw.decode_ticks(records, keep_position=True).withColumns({"topic": F.lit(raw.TICK_TOPIC), "at": F.col("occurred_at")})
    board = records.filter(F.col("topic") == "game_table_entries")
    entries = raw.decode_entries(board, keep_position=True).filter(~F.col("deleted")).withColumn("at", F.col("ts"))
    rows = changes.unionByName(beats, allowMissingColumns=True).unionByName(entries, allowMissingColumns=True).select(
        "topic", *reversed(raw.POSITION), F.col("game_id").alias("key"), F.unix_micros("ts").alias("record_us"), F.col("at").alias("ts"),
        "value", "x", "y", "busy", "kind",
    )
    reached = ordered_scan(
        rows, ["key", "topic"], ["kafka_offset", "kafka_partition"], [Running("reached", "max", F.col("record_us"))],
        width=bucket_width(records, "kafka_offset"),
    )
    numbered = ordered_scan(
        reached, ["key"], ["reached", "topic", "kafka_offset", "kafka_partition"], [Running("seq", "sum", F.lit(1))],
        width=bucket_width(records.select(F.unix_micros("ts").alias("reached")), "reached"),
    )
    log = F.coalesce(*(F.when(F.col("topic") == topic, F.lit(name)) for topic, name in TOPIC_LOGS.items()))
    return numbered.select(
        log.alias("log"), "key", F.col("seq").cast("long").alias("seq"), F.lit(0).cast("long").alias("sub"), "ts",
        F.when(F.col("topic") == "game_status", F.col("value")).alias("status"),
        F.when(F.col("topic") == "head_direction", F.col("value")).alias("direction"),
        "x", "y", "busy", "kind",
    )


def write_imported_logs(rows: DataFrame, target: str) -> None:
    """Write each log as a table of its own, ready for the jobs that read these logs."""
    for name in TOPIC_LOGS.values():
        columns = [part.split()[0] for part in LOG_SCHEMAS[f"{name}_log"].split(", ")]
        write_log(rows.filter(F.col("log") == name).select(*columns), table_path(target, f"{name}_log"))

"""Restoring each game's current state from the topic backup alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.sources import raw

RESTORE_GAMES_SQL = f"""
WITH positions AS (SELECT rec_id, msg_key, (kafka_offset, kafka_partition) AS pos FROM raw_records),
c AS (SELECT * FROM ({raw.DECODE_CHANGELOGS_SQL}) JOIN positions USING (rec_id)),
q AS (SELECT * FROM ({raw.DECODE_QUEUES_SQL}) JOIN positions USING (rec_id)),
t AS (SELECT * FROM ({raw.DECODE_TICKS_SQL}) JOIN positions USING (rec_id)),
u AS (SELECT *, CAST(json_extract(msg_key, '$.position.x') AS INT) AS cx, CAST(json_extract(msg_key, '$.position.y') AS INT) AS cy
      FROM ({raw.DECODE_ENTRIES_SQL}) JOIN positions USING (rec_id) WHERE topic = 'position_usage'),
newest_c AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY topic, game_id ORDER BY pos DESC) = 1),
newest_q AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pos DESC) = 1),
newest_t AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY pos DESC) = 1),
newest_u AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY game_id, cx, cy ORDER BY pos DESC) = 1),
games AS (SELECT game_id FROM c UNION SELECT game_id FROM q UNION SELECT game_id FROM t UNION SELECT game_id FROM u)
SELECT game_id,
       (SELECT value FROM newest_c n WHERE n.game_id = g.game_id AND topic = 'game_status') AS status,
       (SELECT value FROM newest_c n WHERE n.game_id = g.game_id AND topic = 'head_direction') AS direction,
       CAST(len(q.entries) AS INT) AS length, q.entries[1].x AS tail_x, q.entries[1].y AS tail_y,
       t.occurred_at AS last_tick,
       (SELECT count(*) FROM newest_u n WHERE n.game_id = g.game_id AND busy) AS busy_cells
FROM games g LEFT JOIN newest_q q USING (game_id) LEFT JOIN newest_t t USING (game_id)
"""


def restore_games(records: DataFrame) -> DataFrame:
    """One row per game with the newest value of each kind of state in the backup.

    The newest record has the greatest offset, then partition, whatever its time says; a
    delete leaves its part of the state null, or its cell free.  Records that cannot be decoded
    are left out.  Everything folds into one aggregate with a partial step before the shuffle.
    """
    at = F.struct("kafka_offset", "kafka_partition").alias("at")
    changes = raw.decode_changelogs(records, keep_position=True).select("game_id", at, F.col("topic").alias("part"), "value")
    queues = raw.decode_queues(records, keep_position=True).select(
        "game_id", at, F.lit("queue").alias("part"),
        F.size("entries").alias("length"), F.get("entries", F.lit(0)).alias("tail"),
    ).withColumn("length", F.when(F.col("length") >= 0, F.col("length")))
    ticks = raw.decode_ticks(records, keep_position=True).select("game_id", at, F.lit("tick").alias("part"), "occurred_at")
    cells = (
        raw.decode_cell_usage(records).groupBy("game_id", "x", "y").agg(F.max_by("busy", at).alias("busy"))
        .groupBy("game_id").agg(F.count(F.when(F.col("busy"), 1)).alias("busy_cells"))
    )
    rows = changes
    for more in (queues, ticks, cells):
        rows = rows.unionByName(more, allowMissingColumns=True)
    newest = lambda value, part: F.max_by(value, F.when(F.col("part") == part, F.col("at")))
    tail = newest("tail", "queue")
    return rows.groupBy("game_id").agg(
        newest("value", "game_status").alias("status"),
        newest("value", "head_direction").alias("direction"),
        newest("length", "queue").alias("length"),
        tail.x.alias("tail_x"), tail.y.alias("tail_y"),
        newest("occurred_at", "tick").alias("last_tick"),
        F.coalesce(F.max("busy_cells"), F.lit(0).cast("long")).alias("busy_cells"),
    )

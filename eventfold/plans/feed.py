"""The display change feed: one message per board entry and per game end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions.game import END_MESSAGE, cell_message
from eventfold.operators.transforms import distinct_rows, merge_logs
from eventfold.sources.logs import write_log

CHANGE_FEED_SQL = """
SELECT 'entry' AS source, key, seq, sub, ts,
       CAST(x AS VARCHAR) || '-' || CAST(y AS VARCHAR) || '-' ||
       CASE WHEN NOT busy THEN 'BLACK' WHEN kind = 'SNAKE' THEN 'GREEN' WHEN kind = 'WALL' THEN 'WHITE' END AS message
FROM (SELECT DISTINCT * FROM entry_log)
UNION ALL
SELECT 'status', key, seq, sub, ts, '0-0-RED' FROM (SELECT DISTINCT * FROM status_log) WHERE status = 'ENDED'
"""


def entry_messages(entries: DataFrame) -> DataFrame:
    """``x-y-COLOUR`` for each entry row (no de-duplication)."""
    return entries.select(
        F.lit("entry").alias("source"), "key", "seq", "sub", "ts",
        cell_message("x", "y", "busy", "kind").alias("message"),
    )


def end_messages(statuses: DataFrame) -> DataFrame:
    """``0-0-RED`` for each ENDED status row (no de-duplication)."""
    return statuses.filter(F.col("status") == "ENDED").select(
        F.lit("status").alias("source"), "key", "seq", "sub", "ts", F.lit(END_MESSAGE).alias("message")
    )


def change_feed(entries: DataFrame, statuses: DataFrame) -> DataFrame:
    """One message per distinct entry row and one red end marker per distinct ENDED
    row; other statuses and deletes give none."""
    return merge_logs(entry_messages(distinct_rows(entries)), end_messages(statuses.distinct()))


def write_change_feed(feed: DataFrame, target: str, mode: str = "append") -> None:
    """Append messages to the output feed, keyed by game id."""
    write_log(feed.select(F.col("key").alias("msg_key"), "message", "source", "seq", "sub", "ts"), target, mode=mode)

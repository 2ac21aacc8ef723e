"""Reports on play: days, sessions, high scores and the load of the tick scheduler."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions.game import END_MESSAGE, cell_message, is_move_key
from eventfold.operators.scan import Running, ordered_scan
from eventfold.plans.feed import CHANGE_FEED_SQL, end_messages
from eventfold.plans.heartbeats import HEARTBEATS_SQL, running_intervals
from eventfold.plans.presses import JUDGED_PRESSES_SQL, judged_presses
from eventfold.plans.quality import SESSION_SUMMARY_SQL, session_summary
from eventfold.schemas import TICK_PERIOD_MS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
DAY_US = 24 * 60 * MINUTE_US

DAILY_REPORT_SQL = f"""
WITH p AS (
  SELECT CAST(ts AS DATE) AS day, count(DISTINCT key) AS games, count(*) AS presses,
         count(*) FILTER (outcome = 'dead_letter') AS dead_letters,
         count(*) FILTER (value IN ('UP', 'DOWN', 'LEFT', 'RIGHT')) AS moves,
         count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'illegal') AS illegal
  FROM ({JUDGED_PRESSES_SQL}) GROUP BY 1),
s AS (
  SELECT CAST(start_ts AS DATE) AS day, count(*) AS sessions, count(end_seq) AS finished,
         median(ticks) FILTER (end_seq IS NOT NULL) AS median_ticks
  FROM ({SESSION_SUMMARY_SQL}) GROUP BY 1)
SELECT day, coalesce(games, 0) AS games, coalesce(presses, 0) AS presses, coalesce(dead_letters, 0) AS dead_letters,
       coalesce(moves, 0) AS moves, coalesce(accepted, 0) AS accepted, coalesce(illegal, 0) AS illegal,
       coalesce(sessions, 0) AS sessions, coalesce(finished, 0) AS finished, median_ticks
FROM p FULL JOIN s USING (day)
"""

SESSION_REPLAYS_SQL = f"""
WITH starts AS (
  SELECT key, seq AS start_seq, arg_min(ts, sub) AS start_ts FROM status_log WHERE status = 'INITIALIZING' GROUP BY ALL),
spans AS (SELECT *, lead(start_seq) OVER (PARTITION BY key ORDER BY start_seq) AS next_seq FROM starts)
SELECT s.key, start_seq, start_ts,
       coalesce(list({{'ts': f.ts, 'message': f.message}} ORDER BY f.seq, f.sub, f.source) FILTER (f.key IS NOT NULL), []) AS frames
FROM spans s LEFT JOIN ({CHANGE_FEED_SQL}) f
  ON f.key = s.key AND f.seq >= start_seq AND (next_seq IS NULL OR f.seq < next_seq)
GROUP BY ALL
"""

HIGH_SCORES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ticks DESC, end_seq, key, session) AS INT) AS place, key, session, ticks, end_seq, end_ts
FROM ({SESSION_SUMMARY_SQL}) WHERE end_seq IS NOT NULL ORDER BY place LIMIT 100
"""

TICK_LOAD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM status_log WHERE status IS NULL OR status <> 'INITIALIZING'),
n AS (SELECT key, status, epoch_us(ts) AS s, epoch_us(lead(ts) OVER (PARTITION BY key ORDER BY seq, sub, ts, status)) AS e FROM r),
iv AS (SELECT key, s, coalesce(e, (SELECT epoch_us(max(ts)) FROM status_log)) AS e FROM n WHERE status IN ('STARTED', 'RUNNING')),
pieces AS (
  SELECT key, m, greatest(s, m * {MINUTE_US}) AS s, least(e, (m + 1) * {MINUTE_US}) AS e
  FROM (SELECT *, unnest(generate_series(s // {MINUTE_US}, (e - 1) // {MINUTE_US})) AS m FROM iv WHERE e > s)),
at_start AS (
  SELECT a.m, a.s, count(DISTINCT b.key) AS n
  FROM (SELECT DISTINCT m, s FROM pieces) a JOIN pieces b ON a.m = b.m AND b.s <= a.s AND a.s < b.e GROUP BY ALL),
peaks AS (SELECT m, max(n) AS peak FROM at_start GROUP BY m),
games AS (SELECT m, count(DISTINCT key) AS games FROM pieces GROUP BY m),
beats AS (SELECT epoch_us(tick_ts) // {MINUTE_US} AS m, count(*) AS heartbeats FROM ({HEARTBEATS_SQL}) GROUP BY 1)
SELECT make_timestamp(m * {MINUTE_US}) AS minute, games, peak, coalesce(heartbeats, 0) AS heartbeats
FROM games JOIN peaks USING (m) LEFT JOIN beats USING (m)
"""


def _unit(micros: str, unit: int) -> Column:
    """Which whole unit since the epoch holds an instant, in exact integer arithmetic."""
    return F.expr(f"({micros} - pmod({micros}, {unit}L)) div {unit}L")


def _day(ts: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(_unit(f"unix_micros({ts})", DAY_US).cast("int"))


def daily_report(inputs: DataFrame, statuses: DataFrame, directions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per UTC day: games with presses, presses by outcome, sessions started and their median ticks.

    A session counts on the day it started, also when it ended later.
    """
    count = lambda cond: F.count(F.when(cond, 1))
    outcome = F.col("outcome")
    pressed = judged_presses(inputs, statuses, directions).groupBy(_day("ts").alias("day")).agg(
        F.count_distinct("key").alias("games"),
        F.count(F.lit(1)).alias("presses"),
        count(outcome == "dead_letter").alias("dead_letters"),
        count(is_move_key("value")).alias("moves"),
        count(outcome == "accepted").alias("accepted"),
        count(outcome == "illegal").alias("illegal"),
    )
    ended = F.col("end_seq").isNotNull()
    played = session_summary(statuses, ticks).groupBy(_day("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count(ended).alias("finished"),
        F.median(F.when(ended, F.col("ticks"))).alias("median_ticks"),
    )
    counts = ["games", "presses", "dead_letters", "moves", "accepted", "illegal", "sessions", "finished"]
    days = pressed.join(played, "day", "full")
    return days.select("day", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), "median_ticks")


def session_replays(entries: DataFrame, statuses: DataFrame) -> DataFrame:
    """One record per game session with its display messages in order.

    A session runs from an INITIALIZING row's ``seq`` up to the game's next such ``seq``.
    Messages before a game's first start belong to no session.  Messages of the same order
    stand entry first, then status.
    """
    env = ["key", "seq", "sub", "ts"]
    shown = entries.select(*env, "x", "y", "busy", "kind", F.lit("entry").alias("source"), F.lit(1).alias("_side"))
    ends = end_messages(statuses).select(*env, "source", F.lit(1).alias("_side"))
    starts = statuses.filter(F.col("status") == "INITIALIZING").select(*env, F.lit("").alias("source"), F.lit(0).alias("_side"))
    rows = shown.unionByName(ends, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
    is_start = F.col("_side") == 0
    # copies go in the shuffle of the scan; messages are made after it, as cells take less room
    scanned = ordered_scan(
        rows, ["key"], ["seq", "_side", "sub", "source"], [Running("start_seq", "last", F.when(is_start, F.col("seq")))], dedupe=True
    ).withColumn("message", F.when(F.col("source") == "entry", cell_message("x", "y", "busy", "kind")).otherwise(END_MESSAGE))
    sessions = scanned.filter(F.col("start_seq").isNotNull()).groupBy("key", "start_seq").agg(
        F.min_by("ts", F.when(is_start, F.col("sub"))).alias("start_ts"),
        F.sort_array(F.collect_list(F.when(~is_start, F.struct("seq", "sub", "source", "ts", "message")))).alias("_all"),
    )
    frames = F.transform("_all", lambda f: F.struct(f.ts.alias("ts"), f.message.alias("message")))
    return sessions.select("key", "start_seq", "start_ts", frames.alias("frames"))


def high_scores(sessions: DataFrame, places: int = 100) -> DataFrame:
    """The finished sessions with the most ticks; ties go to the one that ended first."""
    order = [F.desc("ticks"), F.asc("end_seq"), F.asc("key"), F.asc("session")]
    best = sessions.filter(F.col("end_seq").isNotNull()).orderBy(*order).limit(places)
    place = F.row_number().over(Window.orderBy(*order))
    return best.select(place.alias("place"), "key", "session", "ticks", "end_seq", "end_ts")


def _minute_pieces(statuses: DataFrame) -> DataFrame:
    """When each game runs, cut at full minutes: disjoint spans ``[s, e)`` in microseconds.

    Intervals of one game can overlap, as event time may step back; they are merged within
    each minute, so a busy game spreads over as many groups as it has minutes.
    """
    until = statuses.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
    spans = running_intervals(statuses, until).select("key", F.unix_micros("start").alias("a"), F.unix_micros("end").alias("b"))
    minutes = F.sequence(_unit("a", MINUTE_US), _unit("(b - 1)", MINUTE_US))
    cut = spans.filter("b > a").select("key", "a", "b", F.explode(minutes).alias("minute")).select(
        "key", "minute",
        F.greatest("a", F.col("minute") * MINUTE_US).alias("s"),
        F.least("b", (F.col("minute") + 1) * MINUTE_US).alias("e"),
    )
    earlier = Window.partitionBy("key", "minute").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    # A span starts where all earlier ones have ended, so what is left of each overlaps none.
    return cut.withColumn("s", F.greatest("s", F.max("e").over(earlier))).filter("e > s")


def tick_load(statuses: DataFrame, period_ms: int = TICK_PERIOD_MS) -> DataFrame:
    """Per UTC minute in which a game runs: games, most games at one instant, heartbeats due.

    Heartbeats follow from the length of each span, without making a row for each.  The peak
    adds up starts and stops second by second, then carries the seconds' totals through the
    minute, so no task sorts a whole minute of all games.
    """
    pieces = _minute_pieces(statuses)
    due = _unit("(e - 1)", period_ms * 1000) - _unit("(s - 1)", period_ms * 1000)
    totals = pieces.groupBy("minute", "key").agg(F.sum(due).alias("due")).groupBy("minute").agg(
        F.count(F.lit(1)).alias("games"), F.sum("due").alias("heartbeats")
    )
    ends = F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("change")), F.struct(F.col("e").alias("at"), F.lit(-1).alias("change")))
    changes = pieces.select("minute", F.inline(ends)).groupBy("minute", "at").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("minute", "second").orderBy("at")
    by_second = (
        changes.withColumn("second", _unit("at", SECOND_US))
        .withColumn("running", F.sum("change").over(running))
        .groupBy("minute", "second")
        .agg(F.sum("change").alias("change"), F.max("running").alias("top"))
    )
    earlier = Window.partitionBy("minute").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = by_second.select("minute", (carried + F.col("top")).alias("top")).groupBy("minute").agg(F.max("top").alias("peak"))
    return totals.join(peaks, "minute").select(
        F.timestamp_micros(F.col("minute") * MINUTE_US).alias("minute"), "games", "peak", "heartbeats"
    )

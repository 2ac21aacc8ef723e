"""Reports, publishing, purging and restoring against SQL stating the same results."""

from __future__ import annotations

import os
import shutil

import pytest
from sql_results import assert_matches_sql
from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.plans import presses, publish, purge, reports, restore, tables
from eventfold.sources.logs import read_table

CASES = {
    "press_trace": (jobs.press_trace, presses.PRESS_TRACE_SQL),
    "daily_report": (jobs.daily_report, reports.DAILY_REPORT_SQL),
    "tick_load": (jobs.tick_load, reports.TICK_LOAD_SQL),
    "restore_games": (jobs.restore_games, restore.RESTORE_GAMES_SQL),
    "purge_deleted_games": (jobs.purge_deleted_games, purge.PURGED_ROWS_SQL),
    "publish_topics": (jobs.publish_topics, publish.PUBLISH_TOPICS_SQL),
    "high_scores_stream": (jobs.high_scores_stream, reports.HIGH_SCORES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_session_replays_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.session_replays(spark, folder).select(
        "key", "start_seq", "start_ts",
        F.array_join(F.transform("frames", lambda f: F.concat_ws(" ", F.unix_micros(f.ts), f.message)), ",").alias("frames"),
    )
    text = "array_to_string(list_transform(frames, lambda f: epoch_us(f.ts) || ' ' || f.message), ',')"
    assert_matches_sql(got, folder, f"SELECT key, start_seq, start_ts, {text} AS frames FROM ({reports.SESSION_REPLAYS_SQL})")

"""Plan checks: batch jobs stay JVM-side, never pair rows, never window unpartitioned,
and push filters and column pruning into the Parquet scan."""

from __future__ import annotations

import re

import pytest

from eventfold.operators.scan import set_bucket_width
from eventfold.plans import feed, moves, purge, rebuild, reports, tables, ticks
from eventfold.schemas import TABLE_SCHEMAS
from eventfold.sources import raw
from eventfold.sources.logs import read_table

NAMES = ["input_log", "status_log", "direction_log", "entry_log", "tick_log"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normal(df) -> str:
    """The plan without the numbers of its columns."""
    return re.sub(r"#\d+L?", "", _plan(df))


@pytest.fixture(scope="module")
def logs(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in NAMES}
    return t


def _jobs(t):
    return {
        "validate_moves": moves.validate_moves(t["input_log"], t["status_log"], t["direction_log"]),
        "evaluate_ticks": ticks.evaluate_ticks(t["tick_log"], t["direction_log"], t["entry_log"]),
        "live_bodies": tables.live_bodies(t["entry_log"]),
        "rebuild_paths": rebuild.rebuild_paths(t["tick_log"], t["direction_log"], t["status_log"]),
        "rebuild_directions": rebuild.rebuild_directions(t["input_log"], t["status_log"]),
    }


@pytest.mark.parametrize("width", ["inf", "1000000000.0"])
def test_batch_plans_are_jvm_only_and_partitioned(spark, logs, width):
    spark.conf.set("eventfold.scan.bucketWidth", width)
    try:
        for name, df in _jobs(logs).items():
            plan = _plan(df)
            assert "Python" not in plan and "ArrowEval" not in plan, name
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            assert "SinglePartition" not in plan, name
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")


def test_bucketed_scan_windows_by_key_and_bucket(spark, logs):
    spark.conf.set("eventfold.scan.bucketWidth", "1000000000.0")
    try:
        plan = _plan(moves.validate_moves(logs["input_log"], logs["status_log"], logs["direction_log"]))
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")
    assert "_scan_bucket" in plan


def test_filters_and_columns_reach_the_scan(spark, logs):
    set_bucket_width([logs["entry_log"]])
    plan = _plan(tables.snake_heads(logs["entry_log"]))
    assert "EqualTo(kind,SNAKE)" in plan and "EqualTo(busy,true)" in plan
    moves_plan = _plan(moves.validate_moves(logs["input_log"], logs["status_log"], logs["direction_log"]))
    assert "ReadSchema: struct<key:string,seq:bigint,sub:bigint,direction:string>" in moves_plan
    at = _plan(tables.board_at_time(logs["entry_log"]))
    assert "LessThanOrEqual(ts," in at


def test_lookup_of_several_tables_is_one_shuffle(spark, logs):
    spark.conf.set("eventfold.scan.bucketWidth", "inf")
    try:
        plan = _plan(moves.validate_moves(logs["input_log"], logs["status_log"], logs["direction_log"]))
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1


def test_direction_rebuild_shuffles_once(spark, logs):
    spark.conf.set("eventfold.scan.bucketWidth", "inf")
    try:
        plan = _plan(rebuild.rebuild_directions(logs["input_log"], logs["status_log"]))
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_tick_lookups_share_one_shuffle(spark, logs):
    spark.conf.set("eventfold.scan.bucketWidth", "inf")
    try:
        plan = _plan(ticks.conflict_report(logs["tick_log"], logs["direction_log"], logs["entry_log"]))
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")
    assert plan.count("Exchange hashpartitioning") == 1


def test_exported_entries_stay_together_by_game_and_hour(spark, logs):
    assert "hashpartitioning(key, _hour" in _normal(raw.encode_entries(logs["entry_log"]))


def test_display_messages_stay_together_by_game_and_hour(spark, logs):
    assert "hashpartitioning(key, _hour" in _normal(feed.change_feed(logs["entry_log"], logs["status_log"]))


def test_purged_logs_stay_together_by_game_and_hour(spark, logs):
    kept = purge.purge(logs["entry_log"], purge.deletion_cuts(logs["status_log"]))
    assert "hashpartitioning(key, _hour" in _normal(kept)


def test_payloads_are_not_parsed_again_for_each_rule(spark):
    records = spark.createDataFrame([], TABLE_SCHEMAS["raw_records"])
    for rows in (raw.quarantine_payloads(records), raw.decode_entries(records), raw.decode_enriched_ticks(records)):
        parsing = [line for line in _plan(rows).splitlines() if "parseJson" in line]
        assert parsing and not any("Filter" in line for line in parsing)


def test_entries_are_dealt_by_cell_before_they_are_sorted(spark):
    entries = spark.createDataFrame([], TABLE_SCHEMAS["entry_log"])
    steps = _plan(tables.cell_occupancy(entries)).splitlines()
    last = lambda name: max(n for n, step in enumerate(steps) if name in step)
    assert last("Exchange") > last("Aggregate")


def test_session_replays_take_one_shuffle(spark):
    spark.conf.set("eventfold.scan.bucketWidth", "inf")
    try:
        entries, statuses = (spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("entry_log", "status_log"))
        assert _plan(reports.session_replays(entries, statuses)).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")

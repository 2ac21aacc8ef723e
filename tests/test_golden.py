"""Small hand-built cases with known answers, one per rule of the game.

All rows here are made up for the tests: game ids, orders and times are invented.
"""

from __future__ import annotations

import datetime as dt

import pytest

from eventfold.plans import feed, heartbeats, moves, rebuild, routing, tables, ticks
from eventfold.schemas import LOG_SCHEMAS

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _ts(seq: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seq)


def log(spark, name, rows):
    """Rows of log ``name`` given as (key, seq, sub, *values); ts follows seq."""
    full = [(r[0], r[1], r[2], _ts(r[1]), *r[3:]) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMAS[name])


def empty(spark, name):
    return spark.createDataFrame([], LOG_SCHEMAS[name])


def test_routes_are_exact(spark):
    values = ["UP", "SPACE", "up", " UP", "", None]
    inputs = log(spark, "input_log", [("g", i, 0, v) for i, v in enumerate(values)])
    got = {r.seq: r.route for r in routing.route_input(inputs).collect()}
    assert [got[i] for i in range(6)] == ["movement", "admin"] + ["dead_letter"] * 4


def test_lifecycle_from_commands_and_ends(spark):
    inputs = log(spark, "input_log", [("g", s, 0, "SPACE") for s in (1, 2, 3, 5)])
    statuses = log(spark, "status_log", [("g", 4, 0, "ENDED")])
    got = rebuild.rebuild_lifecycle(inputs, statuses).orderBy("seq", "sub").collect()
    assert [r.status for r in got] == ["INITIALIZING", "RUNNING", "PAUSED", "RUNNING", "ENDED", "INITIALIZING", "RUNNING"]


def test_moves_judged_against_state(spark):
    statuses = log(spark, "status_log", [("g", 1, 0, "RUNNING"), ("p", 1, 0, "PAUSED"), ("s", 1, 0, "STARTED")])
    directions = log(spark, "direction_log", [("g", 1, 0, "NORTH"), ("p", 1, 0, "NORTH"), ("s", 1, 0, "NORTH")])
    inputs = log(spark, "input_log", [("g", 2 + i, 0, v) for i, v in enumerate(["UP", "DOWN", "LEFT", "RIGHT"])]
                 + [("p", 2, 0, "LEFT"), ("s", 2, 0, "LEFT"), ("n", 2, 0, "LEFT")])
    got = {(r.key, r.seq): r.verdict for r in moves.validate_moves(inputs, statuses, directions).collect()}
    assert [got[("g", s)] for s in (2, 3, 4, 5)] == ["accepted", "reversal", "accepted", "accepted"]
    assert [got[(k, 2)] for k in ("p", "s", "n")] == ["not_running", "not_running", "no_status"]
    updates = {r.seq: r.direction for r in moves.direction_updates(inputs, statuses, directions).collect() if r.key == "g"}
    assert updates == {2: "NORTH", 4: "WEST", 5: "EAST"}


def test_direction_rebuild_runs(spark):
    statuses = log(spark, "status_log", [("g", 1, 0, "INITIALIZING"), ("g", 1, 1, "RUNNING")])
    inputs = log(spark, "input_log", [("g", 2 + i, 0, v) for i, v in enumerate(["DOWN", "LEFT", "RIGHT", "LEFT", "DOWN"])])
    got = rebuild.rebuild_directions(inputs, statuses).filter("source = 'move'").orderBy("seq").collect()
    assert [(r.accepted, r.direction) for r in got] == [
        (False, "NORTH"), (True, "WEST"), (False, "WEST"), (True, "WEST"), (True, "SOUTH")
    ]


def test_lookup_sees_only_strictly_earlier_state(spark):
    statuses = log(spark, "status_log", [("g", 2, 0, "A"), ("g", 4, 0, "B"), ("g", 6, 0, None)])
    inputs = log(spark, "input_log", [("g", s, 0, "UP") for s in (1, 3, 4, 5, 7)])
    left = {r.seq: r.status for r in moves.inputs_with_status(inputs, statuses).collect()}
    assert [left[s] for s in (1, 3, 4, 5, 7)] == [None, "A", "A", "B", None]
    inner = sorted(r.seq for r in moves.moves_with_status(inputs, statuses).collect())
    assert inner == [3, 4, 5]


def test_tick_into_tail_ends(spark):
    body = [(1, 1), (1, 2), (2, 2), (2, 1)]
    entries = log(spark, "entry_log", [("g", 1, i, x, y, True, "SNAKE") for i, (x, y) in enumerate(body)])
    directions = log(spark, "direction_log", [("g", 1, 0, "WEST")])
    tick_log = log(spark, "tick_log", [("g", 2, 0), ("h", 2, 0)])
    got = ticks.evaluate_ticks(tick_log, directions, entries).collect()
    assert [(r.key, r.outcome, r.target_x, r.target_y) for r in got] == [("g", "ENDED", 1, 1)]
    hits = ticks.conflict_report(tick_log, directions, entries).collect()
    assert [(r.hit_kind, r.hit_seq, r.hit_sub) for r in hits] == [("SNAKE", 1, 0)]


@pytest.mark.parametrize(
    "direction,step,cell", [("NORTH", 12, (10, 16)), ("EAST", 12, (22, 4)), ("WEST", 10, (0, 4)), ("SOUTH", 1, (10, 3))]
)
def test_paths_end_at_first_conflict(spark, direction, step, cell):
    statuses = log(spark, "status_log", [("g", 1, 0, "INITIALIZING")])
    directions = log(spark, "direction_log", [("g", 1, 0, direction)])
    tick_log = log(spark, "tick_log", [("g", 10 + i, 0) for i in range(30)])
    rows = rebuild.rebuild_paths(tick_log, directions, statuses).orderBy("step").collect()
    assert rows[-1].step == step and (rows[-1].x, rows[-1].y) == cell and rows[-1].conflict
    assert not any(r.conflict for r in rows[:-1])


def test_paths_from_heartbeats_turn_at_the_instant_of_a_direction(spark):
    statuses = log(spark, "status_log", [("g", 1, 0, "INITIALIZING"), ("g", 1, 1, "RUNNING"), ("g", 3, 0, "ENDED")])
    directions = log(spark, "direction_log", [("g", 1, 0, "NORTH"), ("g", 2, 0, "EAST")])
    got = rebuild.paths_from_heartbeats(statuses, directions).orderBy("step").collect()
    assert [(r.session, r.step, r.x, r.y, r.conflict) for r in got] == [
        (1, 1, 10, 5, False), (1, 2, 10, 6, False), (1, 3, 11, 6, False), (1, 4, 12, 6, False)
    ]


def test_active_games_after_each_status(spark):
    history = ["RUNNING", "INITIALIZING", "PAUSED", "STARTED", "ENDED"]
    expect = [True, True, False, True, None]
    for n in range(1, len(history) + 1):
        statuses = log(spark, "status_log", [("g", i + 1, 0, s) for i, s in enumerate(history[:n])])
        got = tables.active_games(statuses).collect()
        assert (got[0].active if got else None) == expect[n - 1]


def test_heartbeats_on_the_grid(spark):
    ms = [100, 1200, 2000, 2200, 3000]
    names = ["RUNNING", "PAUSED", "RUNNING", "INITIALIZING", "ENDED"]
    rows = [("g", i + 1, 0, T0 + dt.timedelta(milliseconds=m), s) for i, (m, s) in enumerate(zip(ms, names))]
    statuses = spark.createDataFrame(rows, LOG_SCHEMAS["status_log"])
    got = sorted(r.tick_ts for r in heartbeats.heartbeats(statuses, 500).collect())
    want = [T0 + dt.timedelta(milliseconds=m) for m in (500, 1000, 2000, 2500)]
    assert [g.replace(tzinfo=None) for g in got] == [w.replace(tzinfo=None) for w in want]


def test_change_feed_messages(spark):
    entries = log(spark, "entry_log", [("g", 1, 0, 0, 3, True, "WALL"), ("g", 2, 0, 0, 3, False, "WALL")])
    statuses = log(spark, "status_log", [("g", 3, 0, "ENDED"), ("g", 4, 0, "ENDED"), ("g", 5, 0, "RUNNING")])
    got = sorted(r.message for r in feed.change_feed(entries, statuses).collect())
    assert got == ["0-0-RED", "0-0-RED", "0-3-BLACK", "0-3-WHITE"]

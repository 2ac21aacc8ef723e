"""A key holding a third of all rows: the bucketed lookup stays exact and its shuffle
is keyed by (key, bucket), not by key alone.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from eventfold.operators.lookup import State, lookup_asof
from eventfold.operators.scan import (
    LARGE_KEYS_CONF, ROWS_CONF, ROWS_PER_PARTITION, WIDTH_CONF, Running, deal, large_keys, ordered_scan, use_buckets,
)
from eventfold.plans import ticks


def _rows(n: int):
    rnd = random.Random(11)
    events, states = [], []
    for seq in range(1, n + 1):
        key = "hot" if rnd.random() < 1 / 3 else f"k{rnd.randrange(50)}"
        if rnd.random() < 0.5:
            events.append((key, seq, 0))
        else:
            states.append((key, seq, 0, rnd.choice(["A", "B", None])))
    return events, states


def _brute_force(events, states):
    out = {}
    for key, seq, _ in events:
        earlier = [s for s in states if s[0] == key and s[1] < seq]
        out[(key, seq)] = max(earlier, key=lambda s: s[1])[3] if earlier else None
    return out


def test_hot_key_lookup_is_exact_and_split(spark):
    events, states = _rows(3000)
    ev = spark.createDataFrame(events, "key string, seq long, sub long")
    st = spark.createDataFrame(states, "key string, seq long, sub long, status string")
    spark.conf.set(WIDTH_CONF, "100.0")
    try:
        looked = lookup_asof(ev, ["key"], [State("_st", st, {"status": "status"})])
        plan = looked._jdf.queryExecution().executedPlan().toString()
        got = {(r.key, r.seq): r["_st"]["status"] if r["_st"] else None for r in looked.collect()}
    finally:
        spark.conf.unset(WIDTH_CONF)
    assert "hashpartitioning(key" in plan and "_scan_bucket" in plan
    assert got == _brute_force(events, states)
    hot = sum(1 for k, _, _ in events if k == "hot") + sum(1 for s in states if s[0] == "hot")
    assert hot > 800


def test_scans_that_follow_one_another_read_their_input_once(spark):
    events, states = _rows(400)
    rows = spark.createDataFrame(events + [s[:3] for s in states], "key string, seq long, sub long")
    total = lambda name: Running(name, "sum", F.col("seq"))
    once = ordered_scan(rows, ["key"], ["seq"], [total("a")], width=50.0)
    thrice = ordered_scan(ordered_scan(once, ["key"], ["seq"], [total("b")], width=50.0), ["key"], ["seq"], [total("c")], width=50.0)
    scans = lambda df: df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
    assert scans(thrice) == scans(once) == 2
    assert thrice.filter("a = b and b = c").count() == 400


def test_only_large_keys_are_cut_into_buckets(spark):
    events, _ = _rows(3000)
    rows = spark.createDataFrame(events, "key string, seq long, sub long")
    width, keys = large_keys([rows], rows_per_bucket=100)
    assert keys == ["hot"] and 1 < width < 3000
    assert large_keys([rows], rows_per_bucket=10_000) == (float("inf"), [])


def test_ticks_of_large_and_small_games_find_the_same_state(spark):
    rnd = random.Random(5)
    tick_rows, directions, entries = [], [], []
    for seq in range(1, 1500):
        key, ts = ("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(6)}"), dt.datetime(2025, 3, 3) + dt.timedelta(seconds=seq)
        kind = rnd.random()
        if kind < 0.3:
            tick_rows.append((key, seq, 0, ts))
        elif kind < 0.4:
            directions.append((key, seq, 0, ts, rnd.choice(["NORTH", "SOUTH", "WEST", "EAST", None])))
        else:
            entries.append((key, seq, 0, ts, rnd.randrange(5), rnd.randrange(5), rnd.random() < 0.55, rnd.choice(["SNAKE", "SNAKE", "WALL"])))
    env = "key string, seq long, sub long, ts timestamp"
    logs = [
        spark.createDataFrame(tick_rows, env), spark.createDataFrame(directions, env + ", direction string"),
        spark.createDataFrame(entries, env + ", x int, y int, busy boolean, kind string"),
    ]
    found = []
    try:
        for width, keys in ((float("inf"), []), (60.0, ["hot"]), (60.0, [])):
            use_buckets(spark, width, keys)
            found.append(sorted(map(str, ticks.evaluate_ticks(*logs).collect())))
    finally:
        spark.conf.unset(WIDTH_CONF)
        spark.conf.unset(LARGE_KEYS_CONF)
    assert len(found[0]) > 100
    assert found[0] == found[1] == found[2]


def test_partitions_grow_with_the_rows_a_job_reads(spark):
    """Sorting more rows than fit a task's memory would spill them."""
    rows = spark.createDataFrame([("a", n, 0) for n in range(20)], "key string, seq long, v int")
    spark.conf.set(ROWS_CONF, str(40 * ROWS_PER_PARTITION))
    try:
        assert deal(rows, "key").rdd.getNumPartitions() == 40
        scanned = ordered_scan(rows, ["key"], ["seq"], [Running("total", "sum", F.col("v"))], width=float("inf"), dedupe=True)
        assert scanned.rdd.getNumPartitions() == 40
    finally:
        spark.conf.unset(ROWS_CONF)

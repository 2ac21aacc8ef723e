"""Ordered scans and queues against plain sequential folds.

Each case runs the scan twice: as one window per key, and split into many small
buckets (the path large inputs take), and both must equal a Python fold.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventfold.operators.queue import live_items, oldest_after_each
from eventfold.operators.scan import Running, ordered_scan


def _rows(seed: int, n: int, keys: int):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10 * n), n)
    return [(f"k{rnd.randrange(keys)}", s, rnd.choice([None, rnd.randint(-5, 5)])) for s in seqs]


def _fold(rows):
    out = {}
    by_key = {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((s, v))
    for k, items in by_key.items():
        total, peak, prefix, last, prev_last, mx, prev_mx = 0, None, 0, None, None, None, None
        for s, v in items:
            prev_last, prev_mx = last, mx
            total += v or 0
            prefix += v or 0
            peak = prefix if peak is None else max(peak, prefix)
            if v is not None:
                last = v
                mx = v if mx is None else max(mx, v)
            out[(k, s)] = (total, mx, last, peak, prev_last, prev_mx)
    return out


@pytest.mark.parametrize("width", [None, 7.0])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_aggregates_match_fold(spark, seed, width):
    rows = _rows(seed, 300, 4)
    df = spark.createDataFrame(rows, "key string, seq long, v int")
    v = F.col("v")
    out = ordered_scan(
        df, ["key"], ["seq"],
        [
            Running("s", "sum", v), Running("m", "max", v), Running("l", "last", v),
            Running("p", "maxsum", F.coalesce(v, F.lit(0))),
            Running("pl", "last", v, inclusive=False), Running("pm", "max", v, inclusive=False),
        ],
        width=width,
    ).collect()
    want = _fold(rows)
    assert len(out) == len(rows)
    for r in out:
        assert (r.s, r.m, r.l, r.p, r.pl, r.pm) == want[(r.key, r.seq)], r


@pytest.mark.parametrize("width", [None, 5.0])
def test_totals_are_per_key(spark, width):
    rows = _rows(9, 200, 3)
    df = spark.createDataFrame(rows, "key string, seq long, v int")
    out = ordered_scan(df, ["key"], ["seq"], [], totals=[Running("t", "sum", F.coalesce(F.col("v"), F.lit(0)))], width=width)
    sums = {}
    for k, _, v in rows:
        sums[k] = sums.get(k, 0) + (v or 0)
    for r in out.collect():
        assert r.t == sums[r.key]


def _queue_fold(events):
    """events: (seq, is_add, item) in order; returns oldest after each and final queue."""
    q, oldest = [], []
    for _, add, item in events:
        if add:
            q.append(item)
        elif q:
            q.pop(0)
        oldest.append(q[0] if q else None)
    return oldest, q


@pytest.mark.parametrize("width", [None, 3.0])
def test_queue_matches_fold_with_empty_releases(spark, width):
    # Release, add a, add b, release, release, add c: tails none, a, a, b, none, c.
    events = [(1, False, 0), (2, True, 1), (3, True, 2), (4, False, 0), (5, False, 0), (6, True, 3)]
    df = spark.createDataFrame([("g", s, a, i) for s, a, i in events], "key string, seq long, add boolean, item int")
    spark.conf.set("eventfold.scan.bucketWidth", repr(width) if width else "")
    try:
        got = oldest_after_each(df, ["key"], ["seq"], F.col("add"), ["item"]).orderBy("seq").collect()
        live = live_items(df, ["key"], ["seq"], F.col("add")).collect()
    finally:
        spark.conf.unset("eventfold.scan.bucketWidth")
    assert [r.oldest_item for r in got] == [None, 1, 1, 2, None, 3]
    assert [(r.position, r.item) for r in live] == [(1, 3)]


@pytest.mark.parametrize("seed", [4, 5])
def test_random_queues(spark, seed):
    rnd = random.Random(seed)
    rows = []
    expected = {}
    for key in ["a", "b", "c"]:
        events = [(s, rnd.random() < 0.55, rnd.randint(0, 99)) for s in range(1, 120)]
        oldest, final = _queue_fold(events)
        for (s, add, item), o in zip(events, oldest):
            rows.append((key, s, add, item))
            expected[(key, s)] = o
        expected[key] = final
    df = spark.createDataFrame(rows, "key string, seq long, add boolean, item int")
    for width in [None, 11.0]:
        spark.conf.set("eventfold.scan.bucketWidth", repr(width) if width else "")
        try:
            got = oldest_after_each(df, ["key"], ["seq"], F.col("add"), ["item"]).collect()
            live = live_items(df, ["key"], ["seq"], F.col("add")).collect()
        finally:
            spark.conf.unset("eventfold.scan.bucketWidth")
        for r in got:
            assert r.oldest_item == expected[(r.key, r.seq)]
        for key in ["a", "b", "c"]:
            mine = [r.item for r in sorted((r for r in live if r.key == key), key=lambda r: r.position)]
            assert mine == expected[key]

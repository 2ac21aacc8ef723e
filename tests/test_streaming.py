"""Streams equal batch jobs, across micro-batches and a restart.

Each log is cut into several Parquet files, read one file per micro-batch, so copies
land in different micro-batches.  Rows are shuffled across the files, and for the
appending streams the newest also come first.  The stream runs on the first half of the files, stops, and resumes from its
checkpoint after the rest arrive.
"""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from eventfold.plans import heartbeats, tables
from eventfold.sources.logs import read_table
from eventfold.streaming.runner import delta_folders, read_upserted, upsert_batches

LOGS = ["input_log", "status_log", "direction_log", "entry_log", "tick_log", "raw_records"]
PARTS = 4


def _split(source: str, target: str, name: str, parts: int, upto: int, newest_first: bool) -> None:
    """Write rows of ``name`` as files 0..upto-1 of ``parts`` under ``target/name.parquet``."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    order = list(range(table.num_rows))[::-1]
    if newest_first:
        size = -(-len(order) // parts)
        pieces = [order[i * size:(i + 1) * size] for i in range(parts)]
    else:
        random.Random(7).shuffle(order)
        pieces = [sorted(order[i::parts]) for i in range(parts)]
    out = os.path.join(target, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    for i in range(upto):
        pq.write_table(table.take(pieces[i]), os.path.join(out, f"part{i}.parquet"))


def _stage(sf001, folder, upto, newest_first):
    for name in LOGS:
        _split(sf001, folder, name, PARTS, upto, newest_first)


def feed_routes(t):
    from eventfold.plans.routing import route_input

    return route_input(t["input_log"])


NEWEST_FIRST = ["route_input_stream", "change_feed_stream", "decode_entries_stream"]


def test_upserts_merge_their_deltas(spark, tmp_path):
    """After many micro-batches, also replayed ones, a read touches few folders."""
    write = upsert_batches(str(tmp_path), ["key"], ["seq"])
    want = {}
    for batch in [*range(20), 15, 16]:
        rows = [(k, batch * 10 - k * (batch % 3), f"{k} {batch}") for k in range(batch % 5, 9)]
        write(spark.createDataFrame(rows, "key long, seq long, v string").coalesce(1), batch)
        want |= {k: max((s, v), want.get(k, (-99, ""))) for k, s, v in rows}
    got = read_upserted(spark, str(tmp_path), "key long, seq long, v string", ["key"], ["seq"])
    assert {r.key: (r.seq, r.v) for r in got.collect()} == want
    for n in (0, 1, 7, 8, 9, 64, 1000):
        parts = delta_folders(n)
        assert sum(8**level for level, _ in parts) == n and len(parts) <= 7 * 4
        assert [last for _, last in parts][-1:] == [n - 1] * (n > 0)

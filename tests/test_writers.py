"""Writers: each job's output lands where it belongs and reads back whole."""

from __future__ import annotations

import os

from eventfold.operators.scan import set_bucket_width
from eventfold.plans import ticks
from eventfold.sources.logs import read_table

NAMES = ["input_log", "status_log", "direction_log", "entry_log", "tick_log"]


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tick_outputs_append_ends_and_moves(spark, sf001, tmp_path):
    t = {n: read_table(spark, sf001, n) for n in ("tick_log", "direction_log", "entry_log")}
    set_bucket_width(list(t.values()))
    evaluated = ticks.evaluate_ticks(t["tick_log"], t["direction_log"], t["entry_log"])
    ticks.write_tick_outputs(evaluated, str(tmp_path))
    ended = spark.read.parquet(os.path.join(str(tmp_path), "status_log"))
    moved = spark.read.parquet(os.path.join(str(tmp_path), "entry_log"))
    assert ended.count() == evaluated.filter("outcome = 'ENDED'").count()
    assert moved.count() == 2 * evaluated.filter("outcome = 'moved'").count()
    assert {r.sub for r in moved.select("sub").distinct().collect()} <= {0, 1}

"""Imported backups, repaired presses and tick delivery, against SQL and hand-made rows."""

from __future__ import annotations

import random

import pytest
from sql_results import assert_matches_sql

from eventfold import jobs
from eventfold.operators.gaps import longest_gaps
from eventfold.operators.scan import WIDTH_CONF
from eventfold.plans import delivery, imports, repairs, restore, tables
from eventfold.schemas import LOG_SCHEMAS, RAW_RECORDS_SCHEMA
from eventfold.sources.logs import read_table

CASES = {
    "import_topics": (jobs.import_topics, imports.IMPORT_TOPICS_SQL),
    "repair_presses": (jobs.repair_presses, repairs.REPAIR_PRESSES_SQL),
    "tick_delivery": (jobs.tick_delivery, delivery.TICK_DELIVERY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, folder), folder, sql)


def test_imported_logs_feed_other_jobs(spark, odd, tmp_path):
    """The status table folded from the imported log is the one restored from the backup."""
    records = read_table(spark, odd, "raw_records")
    imports.write_imported_logs(imports.import_topics(records), str(tmp_path))
    folded = {r.key: r.status for r in tables.status_table(read_table(spark, str(tmp_path), "status_log")).collect()}
    restored = {r.game_id: r.status for r in restore.restore_games(records).collect() if r.status}
    assert folded == restored
    assert jobs.evaluate_ticks(spark, str(tmp_path)).count() >= 0


def test_import_orders_by_time_reached(spark):
    # Made-up records: the second status is late, so it follows at the time its log had reached.
    at = lambda s: f"timestamp_seconds({s})"
    rows = [
        ("game_status", 0, 100, '{"type":"RUNNING"}'), ("game_status", 1, 50, None),
        ("head_direction", 0, 70, '{"type":"NORTH"}'), ("head_direction", 1, 100, '{"type":"EAST"}'),
        ("game_table_entries", 0, 60, None), ("game_status", 2, 300, '{"type":"running"}'),
    ]
    text = " UNION ALL ".join(
        f"SELECT {i}L, '{topic}', 0, {offset}L, 'g', {at(s)}, {'NULL' if payload is None else repr(payload)}"
        for i, (topic, offset, s, payload) in enumerate(rows)
    )
    records = spark.sql(text).toDF(*(c.split()[0] for c in RAW_RECORDS_SCHEMA.split(", ")))
    got = imports.import_topics(records).orderBy("seq").collect()
    assert [(r.seq, r.log, r.status or r.direction) for r in got] == [
        (1, "direction", "NORTH"), (2, "status", "RUNNING"), (3, "status", None), (4, "direction", "EAST"),
    ]


def test_repairs_keep_to_safe_changes(spark, tmp_path):
    # Made-up presses, each with what it should be repaired to.
    values = {" up": "UP", "Down\n": "DOWN", " left\xa0": "LEFT", "SPACE BAR": None, "ＵＰ": None, "": None, None: None, "ríght": None}
    rows = [("g", i, 0, None, v) for i, v in enumerate(values)] + [("\tg ", 90, 0, None, "SPACE"), ("g", 91, 0, None, "UP")]
    inputs = spark.createDataFrame(rows, LOG_SCHEMAS["input_log"])
    statuses = spark.createDataFrame([("g", 1, 0, None, "RUNNING")], LOG_SCHEMAS["status_log"])
    directions = spark.createDataFrame([("g", 0, 1, None, "NORTH")], LOG_SCHEMAS["direction_log"])
    repaired = repairs.repair_presses(inputs, statuses, directions)
    got = {r.seq: (r.game_id, r.press, r.outcome) for r in repaired.collect()}
    assert {s: v[1] for s, v in got.items() if s < 90} == dict(enumerate(values.values()))
    assert got[0][2] == "no_status" and got[1][2] == "no_status" and got[2][2] == "accepted" and got[3][2] == "dead_letter"
    assert got[90] == ("g", "SPACE", "PAUSED") and 91 not in got
    repairs.write_repairs(repaired, str(tmp_path))
    again = read_table(spark, str(tmp_path), "input_log")
    assert sorted((r.key, r.seq, r.value) for r in again.collect()) == [("g", 0, "UP"), ("g", 1, "DOWN"), ("g", 2, "LEFT"), ("g", 90, "SPACE")]
    assert spark.read.parquet(f"{tmp_path}/dead_letters").count() == 5


@pytest.mark.parametrize("width", [None, 3000.0])
def test_longest_gaps_equal_a_plain_search(spark, width):
    """Overlapping intervals over 9,000 points, so that blocks of every level take part."""
    draw = random.Random(5)
    points = [("a", draw.randrange(30_000), i) for i in range(9_000)] + [("b", 7, 0), ("b", 7, 1)]
    spans = [("a", i, *sorted((draw.randrange(-50, 30_100), draw.randrange(-50, 30_100)))) for i in range(60)]
    spans += [("a", 100, 0, 30_000), ("b", 0, 7, 8), ("b", 1, 0, 7), ("b", 2, 8, 20), ("b", 3, 5, 5), ("c", 0, 1, 9)]
    got = longest_gaps(
        spark.createDataFrame(spans, "key string, id long, start long, end long"),
        spark.createDataFrame(points, "key string, at long, n long"), ["key"], ["id"], ["n"], width or float("inf"),
    )
    expected = set()
    for key, i, start, end in spans:
        inside = sorted(t for k, t, _ in points if k == key and start <= t < end)
        marks = [start, *inside, end]
        if end > start:
            expected.add((key, i, len(inside), max(b - a for a, b in zip(marks, marks[1:]))))
    assert {(r.key, r.id, r.points, r.gap) for r in got.collect()} == expected


def test_jobs_match_sql_with_many_buckets(spark, odd, monkeypatch):
    logs = {n: read_table(spark, odd, n) for n in ("status_log", "tick_log", "raw_records")}
    monkeypatch.setattr(delivery, "bucket_width", lambda *_: 3.6e9)
    monkeypatch.setattr(imports, "bucket_width", lambda df, column: 500.0 if column == "kafka_offset" else 3.6e9)
    spark.conf.set(WIDTH_CONF, "1e15")
    try:
        assert_matches_sql(delivery.tick_delivery(logs["status_log"], logs["tick_log"]), odd, delivery.TICK_DELIVERY_SQL)
        assert_matches_sql(imports.import_topics(logs["raw_records"]), odd, imports.IMPORT_TOPICS_SQL)
    finally:
        spark.conf.unset(WIDTH_CONF)

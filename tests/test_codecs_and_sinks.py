"""Round trips of the codecs, decode laws, sinks that rerun cleanly, and merge laws."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from eventfold.operators.snapshot import fold_load, merge_load, visible
from eventfold.plans import routing, snapshots, tables
from eventfold.schemas import TABLE_SCHEMAS
from eventfold.sources import raw
from eventfold.sources.logs import read_table


def test_encoded_entries_decode_back(spark, sf001):
    entries = read_table(spark, sf001, "entry_log")
    encoded = raw.encode_entries(entries)
    records = encoded.select(
        F.monotonically_increasing_id().alias("rec_id"), F.lit("game_table_entries").alias("topic"),
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        "msg_key", F.current_timestamp().alias("ts"), "payload",
    )
    decoded = raw.decode_entries(records).select("game_id", "x", "y", "busy", "kind")
    original = entries.distinct().select(F.col("key").alias("game_id"), "x", "y", "busy", "kind")
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0
    sample = encoded.first()
    assert set(json.loads(sample.payload)) == {"position", "busy", "type"}


def test_encoded_occupancy_decodes_under_cell_keys(spark, sf001):
    entries = read_table(spark, sf001, "entry_log")
    occupancy = tables.cell_occupancy(entries)
    encoded = raw.encode_occupancy(occupancy)
    records = encoded.select(
        F.monotonically_increasing_id().alias("rec_id"), F.lit("position_usage").alias("topic"),
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        "msg_key", F.current_timestamp().alias("ts"), "payload",
    )
    decoded = raw.decode_entries(records).select("game_id", "x", "y", "busy", "kind")
    original = occupancy.select(F.col("key").alias("game_id"), "x", "y", "busy", "kind")
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_every_message_is_decoded_quarantined_or_skipped(spark, odd):
    records = read_table(spark, odd, "raw_records")
    distinct = raw.distinct_messages(records).groupBy("topic").count()
    decoded = (
        raw.decode_entries(records).groupBy("topic").count()
        .unionByName(raw.decode_changelogs(records).groupBy("topic").count())
        .unionByName(raw.decode_ticks(records).select(F.lit("game_ticks").alias("topic")).groupBy("topic").count())
        .unionByName(raw.decode_queues(records).select(F.lit("snake_entries").alias("topic")).groupBy("topic").count())
        .unionByName(raw.decode_enriched_ticks(records).select(F.lit("process_tick").alias("topic")).groupBy("topic").count())
    )
    bad = raw.quarantine_payloads(records).groupBy("topic").count()
    msgs = raw.distinct_messages(records)
    skipped = (
        msgs.filter(F.col("payload").isNull() & F.col("topic").isin("game_ticks", "process_tick"))
        .unionByName(
            msgs.filter(F.col("payload").isNull() & (F.col("topic") == "position_usage"))
            .join(raw.decode_entries(records).filter("deleted"), "rec_id", "left_anti")
        )
        .groupBy("topic").count()
    )
    total = decoded.unionByName(bad).unionByName(skipped).groupBy("topic").agg(F.sum("count").alias("n"))
    got = {r.topic: r.n for r in total.collect()}
    want = {r.topic: r["count"] for r in distinct.collect()}
    assert got == want


def test_strict_json_rules(spark):
    # Payloads made up for the test: one good entry and several that break a rule.
    payloads = [
        '{"position":{"x":1,"y":2},"busy":true,"type":"SNAKE","schemaVersion":2}',
        '{"position":{"x":"1","y":2},"busy":true,"type":"SNAKE"}',
        '{"position":{"x":1.0,"y":2},"busy":true,"type":"SNAKE"}',
        '{"position":{"x":1,"y":2},"busy":"true","type":"SNAKE"}',
        '{"position":{"x":1,"y":2},"busy":true,"type":"snake"}',
        '{"position":{"x":1,"y":2},"busy":true,"type":"SNAKE"} trailing',
        '{"position":{"x":1,"y":2},"busy":true,"ty',
        "",
        "{}",
    ]
    rows = [(i, "game_table_entries", 0, i, "g", p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "rec_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, payload string").withColumn(
        "ts", F.current_timestamp()
    )
    good = [r.rec_id for r in raw.decode_entries(records).collect()]
    bad = sorted(r.rec_id for r in raw.quarantine_payloads(records).collect())
    assert good == [0] and bad == list(range(1, len(payloads)))


def test_route_sink_rerun_replaces(spark, sf001, tmp_path):
    routed = routing.route_input(read_table(spark, sf001, "input_log"))
    target = str(tmp_path / "routes")
    routing.write_routes(routed, target)
    routing.write_routes(routed, target)
    back = spark.read.parquet(target)
    assert back.count() == routed.count()
    assert {r.route for r in back.select("route").distinct().collect()} <= {"movement", "admin", "dead_letter"}


def test_merge_any_split_any_order_is_the_same(spark, odd):
    rows = read_table(spark, odd, "status_log").select("key", "seq", "sub", "ts", "status").distinct()
    whole = visible(fold_load(rows, ["key"], ["seq", "sub"]), "status")
    a, b, c = rows.randomSplit([1.0, 1.0, 1.0], seed=3)
    one = merge_load(merge_load(fold_load(c, ["key"], ["seq", "sub"]), a, ["key"], ["seq", "sub"]), b, ["key"], ["seq", "sub"])
    again = merge_load(one, b, ["key"], ["seq", "sub"])
    for got in (visible(one, "status"), visible(again, "status")):
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    assert visible(one, "status").exceptAll(tables.status_table(rows).select(*whole.columns)).count() == 0


def test_late_older_row_cannot_resurrect_a_deleted_game(spark, tmp_path):
    # Made-up rows: a delete at order 5 loaded first, an older RUNNING row loaded later.
    first = spark.createDataFrame([("g", 5, 0, None, None)], "key string, seq long, sub long, ts timestamp, status string")
    second = spark.createDataFrame([("g", 3, 0, None, "RUNNING")], "key string, seq long, sub long, ts timestamp, status string")
    merged = merge_load(fold_load(first, ["key"], ["seq", "sub"]), second, ["key"], ["seq", "sub"])
    assert visible(merged, "status").count() == 0
    assert snapshots.split_loads(first.unionByName(second))[0].count() + snapshots.split_loads(first.unionByName(second))[1].count() == 2


def test_decoding_takes_exactly_one_object_with_a_time_in_range(spark):
    """Payloads made up for the test; each is decoded or quarantined, never both."""
    good = ['{"occuredAt":5}', '{"occuredAt":5}\n', '\t{"occuredAt":5}', '{"occuredAt":9223372036854775}']
    bad = ['{"occuredAt":5}}', '{"occuredAt":5} junk}', '{"occuredAt":5},{}', '{"occuredAt":5},"w":1', '{"occuredAt":5', "[]", "5", "",
           '{"occuredAt":5},1] junk', '{"occuredAt":5},1]', '{"occuredAt":5},"end":1} junk', '{"occuredAt":5},"end":1}',
           '{"occuredAt":9223372036854775807}', '{"occuredAt":-9223372036854775808}', '{"occuredAt":9223372036854776}']
    rows = [(k, "game_ticks", 0, k, "g", None, text) for k, text in enumerate(good + bad)]
    records = spark.createDataFrame(rows, "rec_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, ts timestamp, payload string")
    decoded = {r.rec_id for r in raw.decode_ticks(records).selectExpr("rec_id", "unix_micros(occurred_at) as t").collect() if r.t is not None}
    assert decoded == set(range(len(good)))
    assert {r.rec_id for r in raw.quarantine_payloads(records).collect()} == set(range(len(good), len(rows)))


def test_entry_messages_of_all_topics_are_judged_in_one_pass(spark):
    records = spark.createDataFrame([], TABLE_SCHEMAS["raw_records"])
    plan = raw.decode_entries(records.repartition(2))._jdf.queryExecution().analyzed().toString()
    assert plan.count("Aggregate") == 1

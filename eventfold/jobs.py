"""Jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds the logs as
``<name>.parquet`` tables, and returns a DataFrame; nothing is collected.  Jobs whose result
feeds other logs write these to a folder of their own under the shared scratch folder.  Jobs
that run ordered scans first measure one bucket width over the logs they scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.scan import ROWS_CONF, bucket_width, large_keys, use_buckets
from eventfold.plans import (
    admin, delivery, feed, heartbeats as beats, imports, moves, presses, publish, purge, quality, rebuild, repairs, reports,
    restore, routing, snapshots, tables, ticks,
)
from eventfold.sources import raw
from eventfold.sources.logs import read_table, write_log
from eventfold.streaming import jobs as streams


_COUNTS: dict[tuple[str, str], int] = {}


def _logs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read logs and note how many rows they hold together, which sizes the job's partitions."""
    logs = [read_table(spark, folder, n) for n in names]
    for name, log in zip(names, logs, strict=True):
        if (folder, name) not in _COUNTS:
            _COUNTS[folder, name] = log.count()
    spark.conf.set(ROWS_CONF, str(sum(_COUNTS[folder, n] for n in names)))
    return logs


_WIDTHS: dict[tuple[str, tuple[str, ...]], tuple[float, list[str]]] = {}


def _scanned(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read logs for a job that scans them, sizing scan buckets from those logs.

    The width is measured once per folder and set of logs; it only sizes buckets, so
    a stale value can slow a scan but never change its result.
    """
    logs = _logs(spark, folder, *names)
    key = (folder, tuple(sorted(names)))
    if key not in _WIDTHS:
        _WIDTHS[key] = large_keys(logs)
    use_buckets(spark, *_WIDTHS[key])
    return logs


def route_input(spark: SparkSession, folder: str) -> DataFrame:
    """Route raw key presses to movement, admin or dead letters."""
    (inputs,) = _logs(spark, folder, "input_log")
    routed = routing.route_input(inputs)
    target = snapshots.run_folder(spark, "route_input")
    routing.write_routes(routed, target)
    return spark.read.schema(routed.schema).parquet(target)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Unroutable presses and illegal admin commands in one dead-letter log."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    letters = routing.dead_letters(inputs, statuses)
    target = snapshots.run_folder(spark, "dead_letters")
    routing.write_dead_letters(letters, target)
    return spark.read.schema(letters.schema).parquet(target)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each SPACE command judged against the status it found."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    return _written(spark, admin.status_transitions(inputs, statuses), "status_transitions", admin.write_transitions)


def seed_games(spark: SparkSession, folder: str) -> DataFrame:
    """RUNNING, NORTH and the 83 starting entries for every initialisation."""
    (statuses,) = _logs(spark, folder, "status_log")
    return _written(spark, admin.seed_games(statuses), "seed_games", admin.write_seed_outputs)


def inputs_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every key press with the status as of its arrival."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    return moves.inputs_with_status(inputs, statuses)


def moves_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Movement presses with their status as of arrival; presses without one drop."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    return moves.moves_with_status(inputs, statuses)


def validate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every movement press labelled accepted or with its first rejection reason."""
    inputs, statuses, directions = _scanned(spark, folder, "input_log", "status_log", "direction_log")
    return moves.validate_moves(inputs, statuses, directions)


def direction_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Direction changelog rows written for accepted presses."""
    inputs, statuses, directions = _scanned(spark, folder, "input_log", "status_log", "direction_log")
    return _written(spark, moves.direction_updates(inputs, statuses, directions), "direction_updates")


def ticks_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks with direction, head and tail as of arrival."""
    tick_log, directions, entries = _scanned(spark, folder, "tick_log", "direction_log", "entry_log")
    return ticks.ticks_enriched(tick_log, directions, entries)


def tick_target_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ticks with their target cell's newest entry."""
    tick_log, directions, entries = _scanned(spark, folder, "tick_log", "direction_log", "entry_log")
    return ticks.tick_target_cells(tick_log, directions, entries)


def evaluate_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick decided: the game ends or the snake moves."""
    tick_log, directions, entries = _scanned(spark, folder, "tick_log", "direction_log", "entry_log")
    return _written(spark, ticks.evaluate_ticks(tick_log, directions, entries), "evaluate_ticks", ticks.write_tick_outputs)


def conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Game ends caused by ticks, with the cell and entry hit."""
    tick_log, directions, entries = _scanned(spark, folder, "tick_log", "direction_log", "entry_log")
    return ticks.conflict_report(tick_log, directions, entries)


def derived_status_log(spark: SparkSession, folder: str) -> DataFrame:
    """Status rows of the admin, seed and tick writers merged into one log."""
    inputs, statuses, tick_log, directions, entries = _scanned(
        spark, folder, "input_log", "status_log", "tick_log", "direction_log", "entry_log"
    )
    return admin.derived_status_log(inputs, statuses, tick_log, directions, entries)


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Display messages for entries and game ends."""
    entries, statuses = _logs(spark, folder, "entry_log", "status_log")
    messages = feed.change_feed(entries, statuses)
    target = snapshots.run_folder(spark, "change_feed")
    feed.write_change_feed(messages, target)
    return spark.read.parquet(target).withColumnRenamed("msg_key", "key").select(messages.columns)


def active_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games active or paused after the whole status history."""
    (statuses,) = _logs(spark, folder, "status_log")
    return tables.active_games(statuses)


def status_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current status per game."""
    (statuses,) = _logs(spark, folder, "status_log")
    return tables.status_table(statuses)


def direction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current head direction per game."""
    (directions,) = _logs(spark, folder, "direction_log")
    return tables.direction_table(directions)


def snake_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Current snake head per game."""
    (entries,) = _logs(spark, folder, "entry_log")
    return tables.snake_heads(entries)


def cell_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Newest entry per game and cell."""
    (entries,) = _logs(spark, folder, "entry_log")
    return tables.cell_occupancy(entries)


def board_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's board as one colour per cell."""
    (entries,) = _logs(spark, folder, "entry_log")
    return tables.board_colors(entries)


def board_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied cells per game at the report instant."""
    (entries,) = _logs(spark, folder, "entry_log")
    return tables.board_at_time(entries)


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status updates with the order at which each stopped holding."""
    (statuses,) = _scanned(spark, folder, "status_log")
    return tables.status_history(statuses)


def direction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Direction updates with the order at which each stopped holding."""
    (directions,) = _scanned(spark, folder, "direction_log")
    return tables.direction_history(directions)


def tail_history(spark: SparkSession, folder: str) -> DataFrame:
    """The snake tail after every snake entry."""
    (entries,) = _scanned(spark, folder, "entry_log")
    return tables.tail_history(entries)


def live_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered snake cells each game still holds."""
    (entries,) = _scanned(spark, folder, "entry_log")
    return tables.live_bodies(entries)


def snake_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Current snake tail per game."""
    (entries,) = _scanned(spark, folder, "entry_log")
    return tables.snake_tails(entries)


def validate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the typed logs that break their rules, with the reason; both these and the passing
    rows of each log are written."""
    names = quality.LOG_NAMES
    target = snapshots.run_folder(spark, "validate_logs")
    quality.write_validation(dict(zip(names, _logs(spark, folder, *names))), target)
    return spark.read.parquet(f"{target}/quarantine")


def dedupe_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The entry log without redelivered copies."""
    (entries,) = _logs(spark, folder, "entry_log")
    target = snapshots.run_folder(spark, "dedupe_entries")
    quality.write_dedupe_entries(entries, target)
    return spark.read.schema(entries.schema).parquet(target)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose event time lies behind times already seen for the game."""
    names = quality.LOG_NAMES
    return quality.late_rows(dict(zip(names, _scanned(spark, folder, *names))))


def seed_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Did every initialisation write its RUNNING, NORTH and 83 entries?"""
    statuses, directions, entries = _logs(spark, folder, "status_log", "direction_log", "entry_log")
    return quality.seed_consistency(statuses, directions, entries)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: start, end, pauses and ticks."""
    statuses, tick_log = _scanned(spark, folder, "status_log", "tick_log")
    return quality.session_summary(statuses, tick_log)


def heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """500 ms heartbeats for every game while its status says it runs."""
    (statuses,) = _scanned(spark, folder, "status_log")
    return _written(spark, beats.heartbeats(statuses), "heartbeats")


def rebuild_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Status history derived from SPACE commands and end events alone."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    return rebuild.rebuild_lifecycle(inputs, statuses)


def rebuild_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Direction history derived from movement presses."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    return rebuild.rebuild_directions(inputs, statuses)


def rebuild_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Snake positions and first conflict per session, from ticks and directions."""
    tick_log, directions, statuses = _scanned(spark, folder, "tick_log", "direction_log", "status_log")
    return rebuild.rebuild_paths(tick_log, directions, statuses)


def status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded statuses that disagree with the rebuilt lifecycle."""
    inputs, statuses = _scanned(spark, folder, "input_log", "status_log")
    return rebuild.status_drift(inputs, statuses)


def direction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded directions that disagree with the rebuilt direction history."""
    inputs, statuses, directions = _scanned(spark, folder, "input_log", "status_log", "direction_log")
    return rebuild.direction_drift(inputs, statuses, directions)


def entry_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded board entries compared with those implied by seeds and rebuilt paths."""
    entries, tick_log, directions, statuses = _scanned(spark, folder, "entry_log", "tick_log", "direction_log", "status_log")
    return rebuild.entry_drift(entries, tick_log, directions, statuses)


def decode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Board-entry and cell-usage topic records decoded into typed rows."""
    (records,) = _logs(spark, folder, "raw_records")
    _written(spark, raw.quarantine_payloads(records, topics=raw.ENTRY_TOPICS), "quarantine")
    return raw.decode_entries(records)


def decode_changelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Status and direction topic records decoded into typed changelog rows."""
    (records,) = _logs(spark, folder, "raw_records")
    _written(spark, raw.quarantine_payloads(records, topics=list(raw.CHANGELOG_TOPICS)), "quarantine")
    return raw.decode_changelogs(records)


def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Tick topic records decoded into typed tick times."""
    (records,) = _logs(spark, folder, "raw_records")
    _written(spark, raw.quarantine_payloads(records, topics=[raw.TICK_TOPIC]), "quarantine")
    return raw.decode_ticks(records)


def decode_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Snake-queue topic records decoded into ordered entry arrays."""
    (records,) = _logs(spark, folder, "raw_records")
    _written(spark, raw.quarantine_payloads(records, topics=[raw.QUEUE_TOPIC]), "quarantine")
    return raw.decode_queues(records)


def decode_enriched_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tick commands decoded into typed rows."""
    (records,) = _logs(spark, folder, "raw_records")
    _written(spark, raw.quarantine_payloads(records, topics=[raw.ENRICHED_TOPIC]), "quarantine")
    return raw.decode_enriched_ticks(records)


def quarantine_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that fail their topic's decoding rules."""
    (records,) = _logs(spark, folder, "raw_records")
    return _written(spark, raw.quarantine_payloads(records), "quarantine_payloads")


def encode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Board entries exported as keyed JSON messages."""
    (entries,) = _logs(spark, folder, "entry_log")
    return _written(spark, raw.encode_entries(entries), "encode_entries")


def encode_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Current cell occupancy exported as JSON messages under composite cell keys."""
    (entries,) = _logs(spark, folder, "entry_log")
    return _written(spark, raw.encode_occupancy(tables.cell_occupancy(entries)), "encode_occupancy")


def status_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current-status table built in two loads merged as upserts with deletes."""
    (statuses,) = _logs(spark, folder, "status_log")
    return snapshots.status_snapshot_merge(spark, statuses)


def occupancy_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-occupancy table built in two loads merged as upserts."""
    (entries,) = _logs(spark, folder, "entry_log")
    return snapshots.occupancy_snapshot_merge(spark, entries)


def route_input_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Key presses routed by a stream into one sink partitioned by route."""
    return streams.route_input_stream(spark, folder)


def change_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Display messages published by a stream over the entry and status logs."""
    return streams.change_feed_stream(spark, folder)


def status_transitions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """SPACE commands judged by a stream against the status as of their order."""
    return streams.status_transitions_stream(spark, folder)


def validate_moves_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Movement presses labelled by a stream using state as of their order."""
    return streams.validate_moves_stream(spark, folder)


def evaluate_ticks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks evaluated by a stream against direction, head, tail and occupancy."""
    return streams.evaluate_ticks_stream(spark, folder)


def active_games_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The set of active games maintained by a stream over the status log."""
    return streams.active_games_stream(spark, folder)


def heartbeats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """500 ms heartbeats emitted by a stream, driven by event time."""
    return streams.heartbeats_stream(spark, folder)


def status_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current-status table kept by a stream of upserts and deletes."""
    return streams.status_table_stream(spark, folder)


def occupancy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The per-cell occupancy table kept by a stream of upserts."""
    return streams.occupancy_stream(spark, folder)


def decode_entries_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Board-entry records decoded by a stream, with a quarantine sink."""
    return streams.decode_entries_stream(spark, folder)


def paths_from_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Path rebuild driven by heartbeats generated from status intervals."""
    statuses, directions, tick_log = _scanned(spark, folder, "status_log", "direction_log", "tick_log")
    timed = [df.select(F.unix_micros("ts").alias("_t")) for df in (statuses, directions, tick_log)]
    width = bucket_width(timed[0].unionByName(timed[1]).unionByName(timed[2]), "_t")
    return rebuild.paths_from_heartbeats(statuses, directions, time_width=width)


def play_games_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every status, direction and board entry that games write when played live from their presses and ticks."""
    return streams.play_games_stream(spark, folder)


def press_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every key press with its outcome, its recorded effect and the tick that used it."""
    logs = _scanned(spark, folder, "input_log", "status_log", "direction_log", "tick_log")
    return presses.press_trace(*logs)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's games, presses by outcome and sessions."""
    logs = _scanned(spark, folder, "input_log", "status_log", "direction_log", "tick_log")
    return reports.daily_report(*logs)


def tick_load(spark: SparkSession, folder: str) -> DataFrame:
    """Games running and heartbeats due in every minute."""
    (statuses,) = _scanned(spark, folder, "status_log")
    return reports.tick_load(statuses)


def session_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Every session with its display messages in order, written as a table."""
    entries, statuses = _scanned(spark, folder, "entry_log", "status_log")
    return _written(spark, reports.session_replays(entries, statuses), "session_replays")


def restore_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every game's current state restored from the topic backup, written as a table."""
    (records,) = _logs(spark, folder, "raw_records")
    return _written(spark, restore.restore_games(records), "restore_games")


def import_topics(spark: SparkSession, folder: str) -> DataFrame:
    """A topic backup as typed logs in one order, each written as a table of its own."""
    (records,) = _logs(spark, folder, "raw_records")
    _written(spark, raw.quarantine_payloads(records, topics=list(imports.TOPIC_LOGS)), "quarantine")
    return _written(spark, imports.import_topics(records), "imported_logs", imports.write_imported_logs)


def repair_presses(spark: SparkSession, folder: str) -> DataFrame:
    """Garbled presses repaired and written as an input log to send again; the rest as dead letters."""
    logs = _scanned(spark, folder, "input_log", "status_log", "direction_log")
    return _written(spark, repairs.repair_presses(*logs), "repaired_presses", repairs.write_repairs)


def tick_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks due and delivered, and the longest silence, in every stretch in which a game ran."""
    statuses, tick_log = _scanned(spark, folder, "status_log", "tick_log")
    return delivery.tick_delivery(statuses, tick_log)


def purge_deleted_games(spark: SparkSession, folder: str) -> DataFrame:
    """Write the logs without the history of deleted games and count what went."""
    names = quality.LOG_NAMES
    logs = dict(zip(names, _logs(spark, folder, *names)))
    purge.write_purged_logs(logs, snapshots.run_folder(spark, "purged_logs"))
    return purge.purged_rows(logs)


def publish_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every message the game's jobs write, published to its topic's own folder."""
    logs = _scanned(spark, folder, "input_log", "status_log", "direction_log", "entry_log", "tick_log")
    return publish.publish_topics(publish.topic_messages(*logs), snapshots.run_folder(spark, "topics"))


def high_scores_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 longest finished sessions, kept up to date by a stream."""
    _scanned(spark, folder, "status_log", "tick_log")
    return streams.high_scores_stream(spark, folder)


def _written(spark: SparkSession, result: DataFrame, name: str, outputs: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """Write a result, and from it the ``outputs`` that go to logs of their own; returns what was written."""
    target = snapshots.run_folder(spark, name)
    write_log(result, f"{target}/result")
    stored = spark.read.schema(result.schema).parquet(f"{target}/result")
    if outputs:
        outputs(stored, target)
    return stored

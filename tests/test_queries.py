"""Jobs on the small table folders against SQL stating the same results."""

from __future__ import annotations

import pytest

from sql_results import assert_matches_sql

from eventfold.operators.scan import set_bucket_width
from eventfold.plans import heartbeats, snapshots, tables
from eventfold.sources import raw
from eventfold.sources.logs import read_table

NAMES = ["input_log", "status_log", "direction_log", "entry_log", "tick_log"]


def _logs(spark, folder):
    logs = {n: read_table(spark, folder, n) for n in NAMES}
    set_bucket_width(list(logs.values()))
    return logs


@pytest.mark.parametrize(
    "build,sql",
    [
        (raw.decode_entries, raw.DECODE_ENTRIES_SQL),
        (raw.decode_changelogs, raw.DECODE_CHANGELOGS_SQL),
        (raw.decode_ticks, raw.DECODE_TICKS_SQL),
        (raw.decode_queues, raw.DECODE_QUEUES_SQL),
        (raw.decode_enriched_ticks, raw.DECODE_ENRICHED_TICKS_SQL),
        (raw.quarantine_payloads, raw.QUARANTINE_PAYLOADS_SQL),
    ],
)
def test_decoders_match_sql(spark, odd, build, sql):
    assert_matches_sql(build(read_table(spark, odd, "raw_records")), odd, sql)


def test_snapshot_merge_equals_single_fold(spark, odd, tmp_path):
    statuses = read_table(spark, odd, "status_log")
    got = snapshots.status_snapshot_merge(spark, statuses, str(tmp_path / "s"))
    assert_matches_sql(got, odd, snapshots.STATUS_SNAPSHOT_MERGE_SQL)
    entries = read_table(spark, odd, "entry_log")
    cells = snapshots.occupancy_snapshot_merge(spark, entries, str(tmp_path / "o"))
    assert_matches_sql(cells, odd, snapshots.OCCUPANCY_SNAPSHOT_MERGE_SQL)

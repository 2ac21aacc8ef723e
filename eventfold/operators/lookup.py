"""As-of lookups: join each event to the state that held when it arrived.

A stream-to-table join only sees the table as it stood when the event came in.  Over
recorded logs that is a backward as-of join: for each event take the newest state
row of the same key whose order is strictly smaller.  A state row with equal order
is not seen, so an event never sees its own effects.

Events and state rows are tagged and unioned, and one ``ordered_scan`` carries the
last state forward (no inequality join, which is quadratic per key).  Several state
tables that share the key are looked up in the same scan, so a lookup of direction,
head and tail costs one shuffle.  A state value is wrapped in a struct that is
non-null on every state row, so a delete (null value) hides older values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, ordered_scan

_SIDE = "_side"
_TIE = "_tie"


@dataclass
class State:
    """A state table to look up: its rows, the output struct name and its fields.

    ``fields`` maps output field names to columns (or column names) of ``rows``.
    ``keys`` optionally renames the state's key columns onto the event's key columns,
    in the same order as the lookup keys.
    """

    name: str
    rows: DataFrame
    fields: dict[str, str | Column]
    keys: list[str] | None = None
    order: list[str] = field(default_factory=lambda: ["seq", "sub"])


def lookup_asof(
    events: DataFrame,
    keys: list[str],
    states: list[State],
    order: list[str] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add, for every event, one struct per state with that state's newest values
    strictly before the event in ``order`` (default ``seq, sub``).

    The struct is null when the key has no earlier state row; its fields are null when
    the newest earlier row is a delete.  Every distinct event row is kept once (left
    semantics): exact repeats of events collapse in the same shuffle that partitions
    the rows for the scan.
    """
    order = order or ["seq", "sub"]
    ev = events.select("*", F.lit(0).alias(_SIDE), F.lit(0).cast("long").alias(_TIE))
    parts = [ev]
    for s in states:
        s_keys = s.keys or keys
        s_order = s.order or order
        cols = [F.col(sk).alias(k) for sk, k in zip(s_keys, keys)]
        cols += [F.col(so).alias(o) for so, o in zip(s_order, order)]
        value = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(n) for n, v in s.fields.items()])
        parts.append(
            s.rows.select(*cols, value.alias(s.name), F.lit(1).alias(_SIDE), F.xxhash64(value).alias(_TIE))
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    # Ties on order: events first (side 0), so equal-order state rows stay unseen; a
    # hash of the state value breaks any remaining tie deterministically (a long
    # compares far faster in the sort than the struct itself).
    scan_order = list(order) + [_SIDE, _TIE]
    aggs = [Running(s.name, "last", F.col(s.name)) for s in states]
    out = ordered_scan(union, keys, scan_order, aggs, rows_per_bucket=rows_per_bucket, dedupe=True)
    return out.filter(F.col(_SIDE) == 0).drop(_SIDE, _TIE)


def lookup_inner(events: DataFrame, keys: list[str], states: list[State], order: list[str] | None = None) -> DataFrame:
    """As ``lookup_asof`` but drops events lacking a value for any state
    (no earlier row, or the newest earlier row is a delete)."""
    out = lookup_asof(events, keys, states, order)
    for s in states:
        some = None
        for f in s.fields:
            c = F.col(f"{s.name}.{f}").isNotNull()
            some = c if some is None else (some & c)
        out = out.filter(some)
    return out

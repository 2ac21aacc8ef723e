"""Expanding time intervals into points of a fixed grid.

Each interval ``[start, end)`` becomes the grid instants inside it, where the grid is
every whole multiple of ``period`` counted from the Unix epoch (integer microseconds,
so no rounding).  Long intervals are cut into chunks of at most ``chunk`` points and
the chunks are spread over tasks before they are exploded, so one long interval never
makes one task emit millions of rows.  Overlaps are cut off the intervals, which are few, so
that the points, which are many, are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.scan import Running, bucket_width, ordered_scan, session_width, spread


def grid_points(
    intervals: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    period_us: int,
    out: str = "tick_ts",
    chunk: int = 4096,
) -> DataFrame:
    """One row per (keys, grid instant) covered by some interval; duplicates merge.

    An interval whose end is not after its start is empty.
    """
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end))
    # First and last grid index inside [start, end): ceil(start/p) .. ceil(end/p) - 1,
    # in exact integer arithmetic: ceil(v/p) = (v + pmod(-v, p)) / p.
    up = lambda c: F.expr(f"({c} + pmod(-{c}, {period_us}L)) div {period_us}L")
    spans = intervals.select(*keys, s.alias("_s"), e.alias("_e"))
    spans = spans.select(*keys, up("_s").alias("_lo"), (up("_e") - 1).alias("_hi")).filter(F.col("_hi") >= F.col("_lo"))
    chunks = _apart(spans, keys).select(
        *keys, "_lo", "_hi",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_hi") - F.col("_lo")) / chunk).cast("long"))).alias("_c"),
    )
    pieces = chunks.select(
        *keys,
        (F.col("_lo") + F.col("_c") * chunk).alias("_a"),
        F.least(F.col("_hi"), F.col("_lo") + F.col("_c") * chunk + (chunk - 1)).alias("_b"),
    )
    points = spread(pieces, *keys, "_a").select(*keys, F.explode(F.sequence(F.col("_a"), F.col("_b"))).alias("_i"))
    return points.select(*keys, F.timestamp_micros(F.col("_i") * period_us).alias(out))


def _apart(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The spans without the points that earlier ones of their key hold."""
    width = session_width(spans, "_lo")
    if math.isfinite(width):  # it was measured for the order of a log, not for points
        width = bucket_width(spans, "_lo")
    seen = ordered_scan(spans, keys, ["_lo", "_hi"], [Running("_seen", "max", F.col("_hi"), inclusive=False)], width=width)
    return seen.withColumn("_lo", F.greatest("_lo", F.col("_seen") + 1)).filter("_hi >= _lo").drop("_seen")

"""How many points fall into each interval, and the longest stretch without one.

Intervals of a key may overlap, so joining each to its points could pair most rows of a hot
key with each other.  Instead one ordered scan ranks the points and tells for both ends of an
interval how many points lie before them.  The interval's points are then a range of ranks,
and the longest gap in the range comes from a few blocks of ranks whose longest gap is known:
single points at the range's ends, ``BLOCK`` points further in, ``BLOCK**2`` in the middle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.scan import Running, ordered_scan
from eventfold.session import scratch_root

BLOCK = 64
LEVELS = 2


def _blocks(low: Column, high: Column) -> Column:
    """The blocks ``(level, block)`` that together cover the ranks from ``low`` up to, not including, ``high``."""
    runs = []
    for level in range(LEVELS + 1):
        inner_low, inner_high = F.ceil(low / BLOCK), F.floor(high / BLOCK)
        inner = inner_high > inner_low if level < LEVELS else F.lit(False)
        runs.append((level, low, F.when(inner, inner_low * BLOCK).otherwise(high)))
        runs.append((level, F.when(inner, inner_high * BLOCK).otherwise(high), high))
        low, high = F.when(inner, inner_low).otherwise(0), F.when(inner, inner_high).otherwise(0)
    return F.flatten(F.array(*(_run(level, a, b) for level, a, b in runs)))


def _run(level: int, low: Column, high: Column) -> Column:
    """The blocks of one level from ``low`` up to, not including, ``high``."""
    blocks = F.transform(F.sequence(low, high - 1), lambda n: F.struct(F.lit(level).alias("level"), n.cast("long").alias("block")))
    return F.when(high > low, blocks).otherwise(F.array().cast("array<struct<level:int,block:bigint>>"))


def longest_gaps(
    intervals: DataFrame, points: DataFrame, keys: list[str], ids: list[str], ties: list[str], width: float | None = None
) -> DataFrame:
    """Add to each interval the number of its ``points`` and its longest ``gap``.

    Intervals have ``keys``, ``ids`` (unique within the keys), ``start`` and ``end``; points have
    ``keys``, ``at`` and ``ties``, which order points of one instant.  All times are whole numbers
    of one unit.  A point at the start counts, one at the end doesn't.  The gap is the longest time
    between neighbours among the start, the points and the end; without points it is the whole
    interval.  Intervals that don't end after their start are left out.  ``width`` sizes the scan's
    buckets in units of time.
    """
    spans = intervals.filter(F.col("end") > F.col("start")).select(*keys, *ids, "start", "end")
    ends = spans.select("*", F.explode(F.array("start", "end")).alias("at")).withColumn("point", F.lit(0))
    rows = points.select(*keys, "at", *(F.col(t).alias(f"_tie_{t}") for t in ties)).withColumn("point", F.lit(1))
    ranked = ordered_scan(
        rows.unionByName(ends, allowMissingColumns=True), keys, ["at", "point", *(f"_tie_{t}" for t in ties)],
        [
            Running("rank", "sum", F.col("point")),
            Running("before", "last", F.when(F.col("point") == 1, F.col("at")), inclusive=False),
        ],
        width=width,
    ).drop(*(f"_tie_{t}" for t in ties))
    # Blocks of every level and the intervals all read the ranks: they are computed once.
    path = f"{scratch_root(ranked.sparkSession)}/gaps-{uuid.uuid4().hex}"
    ranked.write.partitionBy("point").parquet(path)
    ranked = ranked.sparkSession.read.schema(ranked.schema).parquet(path)

    single = ranked.filter("point = 1").select(
        *keys, F.lit(0).alias("level"), F.col("rank").alias("block"), "at", (F.col("at") - F.col("before")).alias("gap")
    )
    blocks, finer = single, single
    for level in range(1, LEVELS + 1):
        finer = finer.groupBy(*keys, F.floor(F.col("block") / BLOCK).alias("block")).agg(F.max("gap").alias("gap"))
        blocks = blocks.unionByName(finer.withColumn("level", F.lit(level)), allowMissingColumns=True)

    whole = [*keys, *ids, "start", "end"]
    at_end = F.col("at") == F.col("end")
    found = ranked.filter("point = 0").groupBy(*whole).agg(
        F.max(F.when(~at_end, F.col("rank"))).alias("low"),
        F.max(F.when(at_end, F.col("rank"))).alias("high"),
        F.max(F.when(at_end, F.col("before"))).alias("last"),
    )
    # The first point's gap reaches back to the start, not to the point before it.
    first = F.struct(F.lit(0).alias("level"), (F.col("low") + 1).alias("block"))
    needed = F.when(F.col("high") > F.col("low"), F.concat(F.array(first), _blocks(F.col("low") + 2, F.col("high") + 1)))
    parts = found.select("*", F.explode_outer(needed).alias("part")).select("*", "part.level", "part.block").drop("part")
    is_first = (F.col("level") == 0) & (F.col("block") == F.col("low") + 1)
    gap = F.when(is_first, F.col("at") - F.col("start")).otherwise(F.col("gap"))
    return (
        parts.join(blocks, [*keys, "level", "block"], "left")
        .groupBy(*whole, "low", "high", "last").agg(F.max(gap).alias("gap"))
        .select(
            *whole, (F.col("high") - F.col("low")).alias("points"),
            F.when(F.col("high") > F.col("low"), F.greatest("gap", F.col("end") - F.col("last")))
            .otherwise(F.col("end") - F.col("start")).alias("gap"),
        )
    )

"""Ordered queues replayed from add and release rows.

Each key's rows are replayed in order: an add appends its item, a release removes the
oldest item and is ignored when the queue is empty.  Instead of a sequential fold,
with running counts ``adds`` and ``releases`` the number of items actually removed is

    popped = releases - max(0, running max of (releases - adds))

so the live items after any row are the adds ranked ``popped + 1`` to ``adds``.
Running counts come from one skew-safe ``ordered_scan``; finding an item by rank is
an equi-join on ``(key, rank)``, which spreads evenly however large a key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.scan import Running, ordered_scan


def queue_counts(rows: DataFrame, keys: list[str], order: list[str], is_add: Column) -> DataFrame:
    """Add ``_is_add``, ``adds``, ``popped`` after each row, and the per-key totals
    ``adds_total`` and ``popped_total``."""
    add = F.when(is_add, 1).otherwise(0)
    rel = F.when(is_add, 0).otherwise(1)
    scanned = ordered_scan(
        rows.withColumn("_is_add", is_add),
        keys,
        order,
        [
            Running("adds", "sum", add),
            Running("_rels", "sum", rel),
            Running("_deficit", "maxsum", rel - add),
        ],
        totals=[
            Running("adds_total", "sum", add),
            Running("_rels_total", "sum", rel),
            Running("_deficit_total", "maxsum", rel - add),
        ],
    )
    return scanned.withColumns(
        {
            "popped": F.col("_rels") - F.greatest(F.lit(0), F.col("_deficit")),
            "popped_total": F.col("_rels_total") - F.greatest(F.lit(0), F.col("_deficit_total")),
        }
    ).drop("_rels", "_deficit", "_rels_total", "_deficit_total")


def oldest_after_each(rows: DataFrame, keys: list[str], order: list[str], is_add: Column, item: list[str]) -> DataFrame:
    """Every row with the oldest live item after applying it (``oldest_<c>`` columns,
    null when the queue is empty)."""
    counted = queue_counts(rows, keys, order, is_add)
    adds = counted.filter("_is_add").select(
        *keys, F.col("adds").alias("_rank"), *[F.col(c).alias(f"oldest_{c}") for c in item]
    )
    want = F.when(F.col("popped") + 1 <= F.col("adds"), F.col("popped") + 1)
    probe = counted.withColumn("_rank", want)
    return probe.join(adds, on=keys + ["_rank"], how="left").drop(
        "_rank", "_is_add", "adds", "popped", "adds_total", "popped_total"
    )


def live_items(rows: DataFrame, keys: list[str], order: list[str], is_add: Column) -> DataFrame:
    """The adds still queued after all rows, with ``position`` 1 for the oldest."""
    counted = queue_counts(rows, keys, order, is_add)
    live = counted.filter(F.col("_is_add") & (F.col("adds") > F.col("popped_total")))
    return live.withColumn("position", (F.col("adds") - F.col("popped_total")).cast("int")).drop(
        "_is_add", "adds", "popped", "adds_total", "popped_total"
    )

"""Folding changelogs into tables, and tables back into update histories.

A changelog holds upserts keyed by ``keys`` and ordered by ``order``; a null value is a
delete.  Folding keeps each key's newest row.  It is an ordinary aggregate with a
partial (map-side) step, so a key holding many rows costs one small partial result
per input partition, not one big task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.operators.scan import Running, ordered_scan


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's row with the greatest ``order``.

    The whole row is compared as a struct led by the order columns, so equal orders
    (clashing rows) are broken by the remaining values, deterministically.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def fold_changelog(rows: DataFrame, keys: list[str], value: str, order: list[str] | None = None) -> DataFrame:
    """Current table of a changelog: newest row per key, deleted keys dropped."""
    order = order or ["seq", "sub"]
    latest = latest_per_key(rows, keys, order)
    return latest.filter(F.col(value).isNotNull())


def with_next_order(rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Add ``next_<o>`` columns: the order of the key's next row (null for the last).

    A row holds from its own order up to, not including, the next.  The scan runs
    backwards (on negated order) so it stays split by buckets like every other scan.
    """
    order = order or ["seq", "sub"]
    neg = {f"_neg_{o}": -F.col(o) for o in order}
    nxt = F.struct(*[F.col(o).alias(o) for o in order])
    out = ordered_scan(
        rows.withColumns(neg),
        keys,
        list(neg) + [F.col(c) for c in rows.columns if c not in keys and c not in order],
        [Running("_next", "last", nxt, inclusive=False)],
    )
    return out.withColumns({f"next_{o}": F.col(f"_next.{o}") for o in order}).drop("_next", *neg)

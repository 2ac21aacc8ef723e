"""Running aggregates over each key's ordered rows that stay parallel under skew.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so a key
that holds a third of the data holds a third of the job.  ``ordered_scan`` splits
each key's order range into buckets and runs in two levels:

1. a window over ``(key, bucket)`` computes each row's running value inside its
   bucket, and one row per ``(key, bucket)`` keeps the bucket's total;
2. a window over the bucket totals of each key (far fewer rows) gives the carry
   into every bucket, which an equi-join on ``(key, bucket)`` adds to the rows.

Buckets are ranges of the first order column, so rows with equal order share a bucket
and bucket order agrees with row order.

Only keys with more than ``rows_per_bucket`` rows need this.  ``set_bucket_width`` finds
them once per job, with a bucket width that gives each bucket about ``rows_per_bucket`` of
their rows, and ``by_key_size`` runs all other keys as plain windows, whatever the scale.

Supported running aggregates (``Running.kind``):

* ``sum``    -- running sum;
* ``max``    -- running maximum;
* ``last``   -- last non-null value (the as-of value);
* ``maxsum`` -- running maximum of the running sum of the expression.

Each can include the current row or stop just before it, and each can also be given
as a per-key total over all rows (``totals``).
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfold.session import scratch_root

DEFAULT_ROWS_PER_BUCKET = 2_000_000

_B = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` of ``kind`` over ``expr``."""

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


WIDTH_CONF = "eventfold.scan.bucketWidth"
LARGE_KEYS_CONF = "eventfold.scan.largeKeys"


def bucket_width(df: DataFrame, col: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> float:
    """Bucket width that cuts ``col``'s range into about ``count / rows_per_bucket``
    equal pieces.  Runs one small aggregate (min, max, count of one column).

    When the input has at most ``rows_per_bucket`` rows, no key can exceed that
    bound, and the width is infinite: scans then need no bucketing at all.
    """
    row = df.agg(
        F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if row is None or row["lo"] is None or row["n"] <= rows_per_bucket:
        return math.inf
    span = row["hi"] - row["lo"] + 1.0
    return max(1.0, float(-(-span * rows_per_bucket // max(row["n"], 1))))


def large_keys(logs: list[DataFrame], col: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[float, list[str]]:
    """The values of ``key`` with more than ``rows_per_bucket`` rows in ``logs`` together,
    and the bucket width for them: infinite when there are none.

    At most one key in ``rows_per_bucket`` rows can be large, so the list stays short.
    """
    counts = [d.groupBy("key").agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")) for d in logs]
    union = counts[0]
    for other in counts[1:]:
        union = union.unionByName(other)
    sizes = union.groupBy("key").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))
    large = sizes.filter((F.col("n") > rows_per_bucket) & F.col("key").isNotNull()).collect()
    if not large:
        return math.inf, []
    span = float(max(r["hi"] for r in large) - min(r["lo"] for r in large)) + 1.0
    return max(1.0, span * rows_per_bucket / sum(r["n"] for r in large)), sorted(r["key"] for r in large)


#: So many rows at most are sorted in one partition, on average; more would not fit a task's memory.
ROWS_PER_PARTITION = 500_000
ROWS_CONF = "eventfold.scan.rows"


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` over partitions whose number grows with the job's input.

    Small inputs take the session's number.  ``ROWS_CONF`` holds the rows that the job reads; it
    only sizes partitions, so a stale value never changes a result.
    """
    wanted, usual = _partitions(df.sparkSession)
    return df.repartition(wanted, *keys) if wanted > usual else df.repartition(*keys)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """As ``deal``, for rows that each grow into many.

    Adaptive execution joins partitions that hold few bytes, and would leave all that such rows
    grow into to one task; a fixed number of partitions stays.
    """
    return df.repartition(max(_partitions(df.sparkSession)), *keys)


def _partitions(spark: SparkSession) -> tuple[int, int]:
    """The partitions that the job's input asks for, and the session's number."""
    rows = int(spark.conf.get(ROWS_CONF, None) or 0)
    return -(-rows // ROWS_PER_PARTITION), int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_buckets(spark: SparkSession, width: float, keys: list[str]) -> None:
    """Keep a bucket width, and the keys it is for, in the session conf; no keys stand for all."""
    spark.conf.set(WIDTH_CONF, repr(width))
    spark.conf.set(LARGE_KEYS_CONF, json.dumps(keys))


def set_bucket_width(logs: list[DataFrame], col: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[float, list[str]]:
    """Find the large keys of a job over ``logs`` and keep them and their bucket width in
    the session conf, so every scan of the job buckets alike without measuring again."""
    found = large_keys(logs, col, rows_per_bucket)
    use_buckets(logs[0].sparkSession, *found)
    return found


def by_key_size(df: DataFrame, job: Callable[[DataFrame, float], DataFrame], width: float) -> DataFrame:
    """``job(rows, width)`` over the rows of large keys, and with an infinite width over all others.

    A job of several scans is split once this way, so that its plain windows can share a shuffle.
    """
    keys = json.loads(df.sparkSession.conf.get(LARGE_KEYS_CONF, None) or "[]")
    if math.isinf(width) or not keys:
        return job(df, width)
    large = F.coalesce(F.col("key").isin(keys), F.lit(False))
    return job(df.filter(~large), math.inf).unionByName(job(df.filter(large), width))


def session_width(df: DataFrame, col: str = "seq", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> float:
    """The bucket width set for the job, else one measured on ``df``."""
    conf = df.sparkSession.conf.get(WIDTH_CONF, None)
    if conf:
        return float(conf)
    return bucket_width(df, col, rows_per_bucket)


def with_bucket(df: DataFrame, col: str, width: float) -> DataFrame:
    """Add the bucket number of ``col``; monotone in ``col`` for any positive width."""
    return df.withColumn(_B, F.floor(F.col(col).cast("double") / F.lit(float(width))))


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    aggs: list[Running],
    totals: list[Running] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    width: float | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``order`` must be a total order for the results to be deterministic; its first
    element must be a numeric column name (it defines the buckets).  Order elements
    are ascending values (names or expressions, not sort orders): negate a value to
    scan backwards.  ``totals`` adds
    per-key aggregates over all rows (their ``inclusive`` flag is ignored).
    ``dedupe`` first drops exact repeats of rows; it is done after the rows are
    partitioned for the window, so the same shuffle serves both.
    """
    totals = totals or []
    first = order[0]
    assert isinstance(first, str), "the first order column must be a column name"
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if width is None:
        width = session_width(df, first, rows_per_bucket)
        scan = lambda rows, w: ordered_scan(rows, keys, order, aggs, totals, rows_per_bucket, w, dedupe)
        return by_key_size(df, scan, width) if "key" in keys else scan(df, width)

    if math.isinf(width):
        if dedupe:
            df = deal(df, *keys).dropDuplicates()
        return _single_level(df, keys, order_cols, aggs, totals)

    part = keys + [_B]
    base = with_bucket(df, first, width)
    if dedupe:
        base = deal(base, *part).dropDuplicates()
    # Rows and bucket totals both read the stored rows, so scans that follow one another
    # compute their input once each instead of twice as often at every step.
    path = f"{scratch_root(df.sparkSession)}/scan-{uuid.uuid4().hex}"
    base.write.parquet(path)
    base = deal(df.sparkSession.read.schema(base.schema).parquet(path), *part)

    # Level 1: running values inside each (key, bucket).
    w_inc = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    w_exc = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    need = {a.name: a for a in aggs}
    for t in totals:
        need.setdefault("_tot_" + t.name, Running("_tot_" + t.name, t.kind, t.expr, True))

    local_inc = {}
    cols = {}
    for name, a in need.items():
        inc = f"_inc_{name}"
        if a.kind == "sum":
            cols[inc] = F.sum(a.expr).over(w_inc)
        elif a.kind == "max":
            cols[inc] = F.max(a.expr).over(w_inc)
        elif a.kind == "last":
            cols[inc] = F.last(a.expr, ignorenulls=True).over(w_inc)
        elif a.kind == "maxsum":
            cols[inc] = F.sum(a.expr).over(w_inc)
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")
        local_inc[name] = inc
    level1 = base.withColumns(cols)
    more = {}
    for name, a in need.items():
        inc = local_inc[name]
        if a.kind == "maxsum":
            more[f"_m_{name}"] = F.max(F.col(inc)).over(w_inc)
            if not a.inclusive:
                more[f"_mx_{name}"] = F.max(F.col(inc)).over(w_exc)
        elif not a.inclusive:
            if a.kind == "sum":
                more[f"_exc_{name}"] = F.sum(a.expr).over(w_exc)
            elif a.kind == "max":
                more[f"_exc_{name}"] = F.max(a.expr).over(w_exc)
            else:
                more[f"_exc_{name}"] = F.last(a.expr, ignorenulls=True).over(w_exc)
    if more:
        level1 = level1.withColumns(more)

    # Bucket totals: plain aggregates of the rows.  Only the peak of a running sum needs windows.
    tot_fields = []
    for name, a in need.items():
        if a.kind == "last":
            total = F.max_by(a.expr, F.when(a.expr.isNotNull(), F.struct(*order_cols)))
        else:
            total = F.max(a.expr) if a.kind == "max" else F.sum(a.expr)
        tot_fields.append(total.alias(f"t_{name}"))
        if a.kind == "maxsum":
            tot_fields.append(F.max(f"_m_{name}").alias(f"tm_{name}"))
    peaks_too = any(a.kind == "maxsum" for a in need.values())
    summary = (level1 if peaks_too else base).groupBy(*part).agg(*tot_fields)

    # Level 2: carry into each bucket from the key's earlier buckets.
    w2 = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys).orderBy(_B).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = {}
    for name, a in need.items():
        t = F.col(f"t_{name}")
        if a.kind == "sum":
            carry[f"_c_{name}"] = F.coalesce(F.sum(t).over(w2), F.lit(0))
        elif a.kind == "max":
            carry[f"_c_{name}"] = F.max(t).over(w2)
        elif a.kind == "last":
            carry[f"_c_{name}"] = F.last(t, ignorenulls=True).over(w2)
        else:
            carry[f"_c_{name}"] = F.coalesce(F.sum(t).over(w2), F.lit(0))
    summary = summary.withColumns(carry)
    peaks = {}
    for name, a in need.items():
        if a.kind == "maxsum":
            peaks[f"_g_{name}"] = F.col(f"_c_{name}") + F.col(f"tm_{name}")
    if peaks:
        summary = summary.withColumns(peaks)
        summary = summary.withColumns(
            {f"_cm_{n}": F.max(F.col(f"_g_{n}")).over(w2) for n in (k[3:] for k in peaks)}
        )
    tot_cols = {}
    for t in totals:
        name = "_tot_" + t.name
        tc = F.col(f"t_{name}")
        if t.kind == "sum":
            tot_cols[t.name] = F.sum(tc).over(w_all)
        elif t.kind == "max":
            tot_cols[t.name] = F.max(tc).over(w_all)
        elif t.kind == "last":
            tot_cols[t.name] = F.last(tc, ignorenulls=True).over(w_all)
        else:
            tot_cols[t.name] = F.max(F.col(f"_g_{name}")).over(w_all)
    if tot_cols:
        summary = summary.withColumns(tot_cols)
    keep = [c for c in summary.columns if c.startswith(("_c_", "_cm_"))] + [t.name for t in totals]
    summary = summary.select(*part, *keep)

    joined = level1.join(summary, on=part, how="inner")
    out = {}
    for a in aggs:
        name = a.name
        c = F.col(f"_c_{name}")
        local = F.col(local_inc[name]) if a.inclusive or a.kind == "maxsum" else F.col(f"_exc_{name}")
        if a.kind == "sum":
            out[name] = c + F.coalesce(local, F.lit(0))
        elif a.kind == "max":
            out[name] = F.greatest(c, local)
        elif a.kind == "last":
            out[name] = F.coalesce(local, c)
        else:
            m = F.col(f"_m_{name}") if a.inclusive else F.col(f"_mx_{name}")
            out[name] = F.greatest(F.col(f"_cm_{name}"), c + m)
    result = joined.withColumns(out)
    drop = [c for c in result.columns if c.startswith(("_inc_", "_exc_", "_m_", "_mx_", "_c_", "_cm_"))]
    return result.drop(*drop, _B)


def _single_level(df: DataFrame, keys: list[str], order_cols: list[Column], aggs: list[Running], totals: list[Running]) -> DataFrame:
    """The same aggregates as one window per key, for inputs small enough that one
    key's rows fit a task.  Built as one projection (two when a running maximum of a
    running sum is asked for), so the plan stays small."""
    w_inc = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    w_exc = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    cols, sums = [], []
    for a in aggs:
        w = w_inc if a.inclusive else w_exc
        if a.kind == "sum":
            cols.append(F.coalesce(F.sum(a.expr).over(w), F.lit(0)).alias(a.name))
        elif a.kind == "max":
            cols.append(F.max(a.expr).over(w).alias(a.name))
        elif a.kind == "last":
            cols.append(F.last(a.expr, ignorenulls=True).over(w).alias(a.name))
        elif a.kind == "maxsum":
            sums.append(("_s_" + a.name, a.name, w_inc if a.inclusive else w_exc))
            cols.append(F.sum(a.expr).over(w_inc).alias("_s_" + a.name))
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")
    for t in totals:
        if t.kind == "sum":
            cols.append(F.sum(t.expr).over(w_all).alias(t.name))
        elif t.kind == "max":
            cols.append(F.max(t.expr).over(w_all).alias(t.name))
        elif t.kind == "last":
            cols.append(F.max_by(t.expr, F.when(t.expr.isNotNull(), F.struct(*order_cols))).over(w_all).alias(t.name))
        else:
            sums.append(("_s_" + t.name, t.name, w_all))
            cols.append(F.sum(t.expr).over(w_inc).alias("_s_" + t.name))
    replaced = {a.name for a in aggs} | {t.name for t in totals}
    out = df.select(*[F.col(c) for c in df.columns if c not in replaced], *cols)
    if sums:
        keep = [c for c in out.columns if not c.startswith("_s_")]
        out = out.select(*keep, *[F.max(F.col(src)).over(w).alias(name) for src, name, w in sums])
    return out

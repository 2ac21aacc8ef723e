"""Connected components: in NumPy for the rows of one task, as Spark joins for all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.shared_keys import look_up
from eventfold.llm.staging import stage


def roots(parent: np.ndarray) -> np.ndarray:
    """Follow every parent to its root."""
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of each pair; the smallest index of a component is its root."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        parent = parent.copy()
        np.minimum.at(parent, np.maximum(x[apart], y[apart]), np.minimum(x[apart], y[apart]))
        parent = roots(parent)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``; small groups come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        if held:
            last = [held[-1].column(k)[-1].as_py() for k in keys]
            other = np.flatnonzero(np.any([c != v for c, v in zip(codes, last, strict=True)], axis=0))
            if not len(other):
                held.append(batch)
                continue
        tail = np.flatnonzero(np.any([c != c[-1] for c in codes], axis=0))
        cut = int(tail[-1]) + 1 if len(tail) else 0
        if cut or held:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def borders(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Start of each group in a sorted table, and its end."""
    codes = [table.column(k).to_numpy() for k in keys]
    new = np.any([c[1:] != c[:-1] for c in codes], axis=0)
    return np.r_[0, np.flatnonzero(new) + 1, len(table)]


def in_cells(rows: DataFrame, id_col: str, blocks: str) -> DataFrame:
    """Split large groups: rows fall into ``blocks`` blocks, and every pair of blocks meets in a cell.

    Adds ``cell``; a row appears once for each cell it belongs to, once for a single block.
    """
    n, own = F.col(blocks), F.pmod(F.xxhash64(id_col), F.col(blocks))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda j: F.least(own, j) * n + F.greatest(own, j))
    return rows.withColumn("cell", F.explode(cells)).drop(blocks)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): component is the smallest id it reaches.

    Alternates two star operations until nothing changes: link all larger neighbours to the
    smallest neighbour, then all smaller ones.  The links shrink to one star for each
    component in a number of rounds that grows with the logarithm of its size.  Minimums are
    combined before the shuffle, and the links of an id that has very many are spread over tasks.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    state = None
    while True:
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        least = ends.groupBy(F.col("e.a").alias("b")).agg(F.min("e.b").alias("m"), F.count("*").alias("n"))
        large = look_up(edges, least.select("b", F.least("b", "m").alias("m"), "n"), ["b"], "a").select("a", F.col("m").alias("b"))
        large = stage(large.distinct(), "links")
        small = look_up(large, large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), ["a"], "b")
        small = small.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stage(small.select("e.a", F.col("e.m").alias("b")).filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

"""Batches for training: length buckets with the least padding, filled by a token budget.

A histogram of all sequence lengths goes through dynamic programming, which places the
bucket borders where the sum of padding is smallest.  In each bucket, sequences are numbered
throughout and cut into batches that fit the token budget when padded to the border.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.staging import stage

#: Rows that one task numbers.
SLOT_ROWS = 100_000


def bucket_borders(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper borders of at most ``buckets`` buckets over sorted lengths, with the least padding."""
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    rows, tokens = np.r_[0, np.cumsum(counts)].astype(float), np.r_[0, np.cumsum(counts * lengths)].astype(float)
    best, cut = np.full(n + 1, np.inf), np.zeros((buckets + 1, n + 1), int)
    best[0] = 0
    for k in range(1, buckets + 1):
        new = np.full(n + 1, np.inf)
        for end in range(1, n + 1):
            cost = best[:end] + (rows[end] - rows[:end]) * lengths[end - 1] - (tokens[end] - tokens[:end])
            cut[k, end] = cost.argmin()
            new[end] = cost[cut[k, end]]
        best = new
    borders, end = [], n
    for k in range(buckets, 0, -1):
        borders.append(int(lengths[end - 1]))
        end = cut[k, end]
    return borders[::-1]


def pack(docs: DataFrame, length_col: str, id_col: str = "doc_id", longest: int = 4096, budget: int = 65536, buckets: int = 16) -> DataFrame:
    """One row per sequence: id, ``part``, ``first_token``, ``n_tokens``, ``padded_to``, ``batch``.

    A document longer than ``longest`` tokens becomes several sequences that cover all of it.
    Batches hold at most ``budget`` tokens with padding; only the last batch of a bucket may
    be far from full.  A document without tokens (or of null length) has one row with no
    batch.  Repeated rows and null ids take places of their own; an empty table gives no
    rows; other input columns play no part.  The histogram has at most ``longest`` entries.
    """
    if budget < longest:
        raise ValueError("the token budget must hold the longest sequence")
    total = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    parts = docs.select(F.col(id_col).alias("id"), total.alias("total"))
    parts = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"greatest(total - 1, 0) div {longest}"))))
    parts = stage(parts.select("id", "part", (F.col("part") * longest).alias("first_token"), F.least(F.col("total") - F.col("part") * longest, F.lit(longest)).alias("n_tokens")), "sequences")
    histogram = sorted((r.n_tokens, r["count"]) for r in parts.filter("n_tokens > 0").groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    borders = bucket_borders(lengths, counts, buckets)
    within = np.searchsorted(borders, lengths)
    slots = [int(-(-counts[within == k].sum() // SLOT_ROWS)) for k in range(len(borders))]

    pick = lambda values: F.coalesce(*(F.when(F.col("n_tokens") <= b, F.lit(v)) for b, v in zip(borders, values, strict=True)), F.lit(None)) if borders else F.lit(None).cast("int")
    filled = parts.filter("n_tokens > 0").withColumns({"padded_to": pick(borders), "order": F.xxhash64("id", "part", "n_tokens")})
    filled = filled.withColumn("slot", F.pmod("order", pick(slots)))
    before = filled.groupBy("padded_to", "slot").count()
    earlier = Window.partitionBy("padded_to").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("padded_to", "slot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("padded_to", "slot").orderBy("order", "id", "part"))
    placed = filled.withColumn("number", number).join(before, ["padded_to", "slot"])
    batch = F.concat_ws("-", "padded_to", F.expr(f"(before + number - 1) div ({budget} div padded_to)"))
    columns = [F.col("id").alias(id_col), "part", "first_token", "n_tokens"]
    empty = parts.filter("n_tokens = 0").select(*columns, F.lit(None).cast("int").alias("padded_to"), F.lit(None).cast("string").alias("batch"))
    return placed.select(*columns, "padded_to", batch.alias("batch")).unionByName(empty)

"""Shards of a bounded size by extendible hashing.

A document's hash is read bit by bit.  All documents start in one bucket; a bucket over the
byte limit is split on its next bit, and only such buckets are, until every shard fits.  The
directory is worked out on sums over short hash prefixes, so documents are not read again for
each split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.staging import stage

#: Hash bits looked at beyond those that an even spread would need.
SPARE_BITS = 4


def row_hash(id_col: str, text_col: str) -> Column:
    """The hash that decides a row's shard; equal rows have the same."""
    return F.xxhash64(id_col, text_col)


def assign_shards(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``row_hash`` and ``shard`` (its hash prefix as bits).

    The texts of a shard take at most ``limit`` UTF-8 bytes together.  Only rows with one and
    the same hash cannot be parted: a single text over the limit, or copies of a row with
    equal id and text, form a shard of their own.  Null texts take no bytes; null ids are
    hashed as such.  An empty table gives no rows; other input columns play no part.
    """
    sizes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = stage(docs.select(F.col(id_col).alias("id"), sizes.alias("n_bytes"), row_hash(id_col, text_col).alias("row_hash"), F.lit("").alias("shard")), "sizes")
    total, used, done = rows.agg(F.sum("n_bytes")).first()[0] or 0, 0, None
    while True:
        bits = min(max(1, (total // limit).bit_length() + SPARE_BITS), 64 - used)
        rows, total = _split(rows, limit, used, bits)
        ready = rows.filter(~F.col("open")).drop("open")
        done = ready if done is None else done.unionByName(ready)
        used += bits
        if total is None or used == 64:
            break
        rows = rows.filter("open").drop("open")
    return done.select(F.col("id").alias(id_col), "n_bytes", "row_hash", "shard")


def _split(rows: DataFrame, limit: int, used: int, bits: int) -> tuple[DataFrame, int | None]:
    """Lengthen each shard's prefix by up to ``bits`` bits; ``open`` marks those still too large."""
    rows = rows.withColumn("cell", F.shiftrightunsigned(F.shiftleft("row_hash", used), 64 - bits))
    cells = rows.groupBy("shard", "cell").agg(F.sum("n_bytes").alias("n"), F.min("row_hash").alias("low"), F.max("row_hash").alias("high"))
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")
    prefix = F.expr(f"shiftright(cell, {bits} - depth)").alias("prefix")
    paths = cells.select("*", depths).select("*", prefix)
    large = paths.groupBy("shard", "depth", "prefix").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    large = large.filter((F.col("n") > limit) & (F.col("low") < F.col("high"))).select("shard", "depth", "prefix")
    deepest = paths.join(large, ["shard", "depth", "prefix"]).groupBy("shard", "cell").agg((F.max("depth") + 1).alias("depth"))
    out = rows.join(deepest, ["shard", "cell"], "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
    own = F.least("depth", F.lit(bits))
    path = F.when(own == 0, "").otherwise(F.expr(f"lpad(bin(shiftright(cell, {bits} - least(depth, {bits}))), least(depth, {bits}), '0')"))
    last = used + bits == 64
    out = out.select("id", "n_bytes", "row_hash", F.concat("shard", path).alias("shard"), F.lit(False).alias("open") if last else (F.col("depth") > bits).alias("open"))
    out = stage(out, "shards")
    return out, out.filter("open").groupBy("shard").agg(F.sum("n_bytes").alias("n")).agg(F.max("n")).first()[0]


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents with one folder for each shard."""
    places = shards.select("row_hash", "shard").distinct()
    rows = docs.withColumn("row_hash", row_hash(id_col, text_col)).join(places, "row_hash").drop("row_hash")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)

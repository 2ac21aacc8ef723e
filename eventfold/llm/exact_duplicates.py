"""Exact duplicates of documents: counting quotient filters, then comparison of bytes.

Each task turns the fingerprints of its rows into counting quotient filters: a fingerprint's
high bits (the quotient) name a range, and the range holds its sorted remainders with a count
each.  Filters of the same range from all tasks merge by their sorted remainders without
loss.  Fingerprints counted more than once send their texts on to be compared byte by byte;
all other texts are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import borders, groups
from eventfold.llm.shared_keys import look_up
from eventfold.llm.staging import stage
from eventfold.session import ship_package

#: Rows for which one range of quotients is meant, and rows after which a task hands over its filters.
RANGE_ROWS, FILTER_ROWS = 1 << 17, 1 << 20
#: ASCII white space, which doesn't tell texts apart.
BLANKS = " \t\n\x0b\x0c\r"

_filters = pa.schema([("quotient", pa.int64()), ("remainders", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def normalised(text: Column | str) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), BLANKS, "")


def _filter(fingerprints: np.ndarray, counts: np.ndarray | None, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with summed counts, and where each quotient begins."""
    order = np.argsort(fingerprints, kind="stable")
    values = fingerprints[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    total = np.diff(np.r_[first, len(values)]) if counts is None else np.add.reduceat(counts[order], first)
    values = values[first]
    quotients = values >> np.uint64(64 - bits) if bits else np.zeros(len(values), np.uint64)
    return values, total, np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])


def _build(bits: int):
    remainder = np.uint64((1 << (64 - bits)) - 1)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counting quotient filters of a task's fingerprints, a row for each range."""

        def hand_over(held: list[np.ndarray]) -> pa.RecordBatch:
            values, counts, start = _filter(np.concatenate(held).view(np.uint64), None, bits)
            offsets = pa.array(np.r_[start, len(values)], pa.int32())
            quotients = (values[start] >> np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)).astype(np.int64)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in ((values & remainder), counts)]
            return pa.RecordBatch.from_arrays([pa.array(quotients), *lists], schema=_filters)

        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            n += batch.num_rows
            if n >= FILTER_ROWS:
                yield hand_over(held)
                held, n = [], 0
        if n:
            yield hand_over(held)

    return built


def _merge(bits: int):
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the filters of each range; give the fingerprints that count more than one."""
        for table in groups(batches, ["quotient"]):
            edge = borders(table, ["quotient"])
            for a, b in zip(edge[:-1], edge[1:], strict=True):
                part = table.slice(a, b - a)
                remainders = np.concatenate([c.flatten().to_numpy() for c in part["remainders"].chunks]).astype(np.uint64)
                counts = np.concatenate([c.flatten().to_numpy() for c in part["counts"].chunks])
                values, total, _ = _filter(remainders, counts, 0)
                high = np.uint64(part["quotient"][0].as_py() << (64 - bits)) if bits else np.uint64(0)
                again = total > 1
                yield pa.RecordBatch.from_arrays([pa.array((values[again] | high).view(np.int64)), pa.array(total[again])], ["fingerprint", "n"])

    return merged


def repeated_fingerprints(rows: DataFrame, fingerprint: str, n_rows: int) -> DataFrame:
    """(fingerprint, n) for every 64-bit fingerprint that occurs more than once in ``rows``.

    The number of ranges follows the number of rows, so a merged range stays of one size.
    """
    bits = max(0, (n_rows // RANGE_ROWS).bit_length())
    filters = rows.select(fingerprint).mapInArrow(_build(bits), "quotient long, remainders array<long>, counts array<long>")
    ranges = filters.repartition("quotient").sortWithinPartitions("quotient")
    return ranges.mapInArrow(_merge(bits), "fingerprint long, n long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical without ASCII white space; null counts as empty.  Of equal
    texts the one with the most characters stays, then the smallest id.  Repeated rows count
    towards the group and share its verdict; an id of null never stays in place of another
    and has ``keep_id`` null only where the whole group has no id.  An empty table gives no
    rows, and other input columns play no part whatever their names.
    """
    ship_package(docs.sparkSession)
    plain = normalised(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("size"), F.sha2(plain, 256).alias("sha"), F.xxhash64(plain).alias("fingerprint"))
    rows = stage(rows, "digests")
    repeated = repeated_fingerprints(rows, "fingerprint", rows.count())

    # texts of repeated fingerprints are grouped by their bytes; sizes first, so sums stay in place
    texts = docs.select(F.col(id_col).alias("id"), plain.alias("plain"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("size"), F.xxhash64(plain).alias("fingerprint"))
    texts = look_up(texts, repeated, ["fingerprint"], "id", "left_semi")
    sizes = texts.groupBy("plain", "size").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    sizes = sizes.select(F.sha2("plain", 256).alias("sha"), "size", "id", "n")
    best = F.max_by("id", F.struct(F.col("id").isNotNull(), "size")).alias("keep_id")
    same = sizes.groupBy("sha").agg(best, F.sum("n").alias("group_size"))
    out = look_up(rows, same.withColumn("n", F.col("group_size")), ["sha"], "id")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return out.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha").alias("text_sha256"))

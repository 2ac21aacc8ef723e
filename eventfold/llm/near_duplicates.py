"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A document's word shingles give 32 minimum hashes, of which 16 bits each are kept: 8 chunks
of 4 positions.  Two signatures that differ in at most 15 positions have a chunk with at
most one difference, so leaving out each position of each chunk in turn (32 keys) brings
every such pair together.  Documents of similarity 0.8 differ in 6.4 positions on average
and in over 15 once in ten thousand.

Signatures within the threshold only mark families of documents; inside a family, links are
confirmed by counting the shingles that full sets share.  Nothing lists all pairs of a group:
each step keeps the links of a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import borders, connected_components, groups, in_cells, roots, unite
from eventfold.llm.shingles import shingle_sets
from eventfold.llm.shared_keys import look_up
from eventfold.llm.staging import stage
from eventfold.llm.textarrays import mix
from eventfold.session import ship_package

CHUNKS, PLACES = 8, 4
#: Differing positions up to which every pair of signatures is found: one error in each chunk.
THRESHOLD = 2 * CHUNKS - 1
#: Rows of a bucket, documents of a family and bytes of its sets that one block takes.
BUCKET_ROWS, FAMILY_ROWS, FAMILY_BYTES = 20000, 1000, 16 << 20

_seeds = mix(np.arange(1000, 1000 + CHUNKS * PLACES, dtype=np.uint64)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """A fingerprint of the whole set and the signature, four 16-bit minimums to a long."""
    least = np.array([((shingles ^ s) * s).min() for s in _seeds]) if len(shingles) else np.zeros(len(_seeds), np.uint64)
    return int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)) if len(shingles) else 0, (mix(least) >> np.uint64(48)).astype(np.uint16).view(np.int64)


def _sketches(words: int):
    @F.arrow_udf("n_shingles long, fingerprint long, signature array<long>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, prints, signatures = [], [], []
            for shingles in shingle_sets(texts, words):
                fingerprint, signature = sketch(shingles)
                sizes.append(len(shingles))
                prints.append(fingerprint)
                signatures.append(signature)
            flat = np.concatenate(signatures) if signatures else np.zeros(0, np.int64)
            arrays = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, CHUNKS), pa.int32()), pa.array(flat))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), arrays], ["n_shingles", "fingerprint", "signature"])

    return sketched


def _sets(words: int):
    @F.arrow_udf("array<long>")
    def listed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = list(shingle_sets(texts, words))
            offsets = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

    return listed


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column in one array, and the offset of each row."""
    column = column.combine_chunks()
    column = column if isinstance(column, pa.ListArray) else pa.concat_arrays(column.chunks)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lengths)].astype(np.int64)


_pairs = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _as_links(ids: np.ndarray, parent: np.ndarray) -> pa.RecordBatch:
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(ids[parent[child]])], schema=_pairs)


def close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link rows of a bucket whose signatures differ in at most the threshold.

    Compares each row with the one ``step`` places further on, for all buckets at once, and
    leaves out pairs that are already connected.
    """
    for table in groups(batches, ["key", "cell"]):
        ids = table["id"].to_numpy()
        marks = _lists(table["signature"])[0].view(np.uint16).reshape(len(ids), -1)
        edge = borders(table, ["key", "cell"])
        last = np.repeat(edge[1:], np.diff(edge))
        parent, row, step = np.arange(len(ids)), np.arange(len(ids)), 1
        while len(row := row[row + step < last[row]]):
            apart = row[parent[row] != parent[row + step]]
            for k in range(0, len(apart), 1 << 17):
                a = apart[k : k + (1 << 17)]
                near = a[(marks[a] != marks[a + step]).sum(axis=1) <= THRESHOLD]
                if len(near):
                    parent = unite(parent, near, near + step)
            step += 1
        yield _as_links(ids, roots(parent))


def _confirm(percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link documents of a family whose full sets are similar enough."""
        for table in groups(batches, ["family", "cell"]):
            ids = table["id"].to_numpy()
            shingles, bounds = _lists(table["shingles"])
            parent, edge = np.arange(len(ids)), borders(table, ["family", "cell"])
            for a, b in zip(edge[:-1], edge[1:], strict=True):
                if b - a > 1:
                    x, y = similar_pairs(shingles[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], percent)
                    parent = unite(parent, x + a, y + a)
            yield _as_links(ids, parent)

    return confirmed


def similar_pairs(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets with 100 * shared >= percent * union: for each set, those to earlier ones
    that are not connected yet."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    order = np.argsort(shingles, kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    value = shingles[order]
    first = np.r_[True, value[1:] != value[:-1]]
    start = np.flatnonzero(first)
    column = np.empty(len(value), np.int64)
    column[order] = np.cumsum(first) - 1
    end = np.r_[start[1:], len(value)]
    parent, left, right = np.arange(n), [], []
    for i in range(1, n):
        own = column[bounds[i] : bounds[i + 1]]
        own = own[end[own] - start[own] > 1]
        size = end[own] - start[own]
        at = np.repeat(start[own] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum()) if len(own) else own
        shared = np.bincount(owner[at], minlength=n)[:i]
        hit = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes[i] + sizes[:i] - shared)))
        if len(hit):
            _, one = np.unique(parent[hit], return_index=True)
            left.append(hit[one])
            right.append(np.full(len(one), i))
            parent = unite(parent, left[-1], right[-1])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct ``words``-word shingles share at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id reachable over
    links, and the document with that id is kept.  Ids are integers.  A null or blank text has
    an empty set and links with nothing.  Repeated rows are returned each with the same
    values; texts under one id count as one document.  A row without an id joins the
    component of a document with the same set, else it has none and is kept.  An empty table
    gives no rows, and other input columns play no part whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stage(rows.select("id", _sketches(words)("text").alias("s")).select("id", "s.*"), "sketches")

    # documents with equal sets are one from here on, under their smallest id
    alike = sketches.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles").agg(F.min("id").alias("same"), F.first("signature").alias("signature"), F.count("*").alias("n"))
    alike = stage(alike.filter("same is not null"), "sets")
    keys = alike.select(F.col("same").alias("id"), F.posexplode("signature").alias("chunk", "value"))
    parts = [F.xxhash64("chunk", F.lit(k), F.col("value").bitwiseAND(F.lit(~(0xFFFF << 16 * k)).cast("long") if k < 3 else F.lit(0xFFFFFFFFFFFF))) for k in range(PLACES)]
    keys = keys.select("id", F.explode(F.array(*parts)).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = shared.select("key", "n", F.ceil(F.col("n") / BUCKET_ROWS).alias("blocks"))
    buckets = in_cells(look_up(keys, shared, ["key"], "id", "inner"), "id", "blocks").join(alike.select(F.col("same").alias("id"), "signature").hint("merge"), "id")
    close = buckets.select("key", "cell", "id", "signature").repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(close_signatures, "a long, b long")
    families = stage(connected_components(close).withColumnRenamed("component", "family"), "families")

    size = alike.groupBy(F.col("same").alias("id")).agg(F.max("n_shingles").alias("n")).join(families, "id").groupBy("family")
    blocks = F.greatest(F.ceil(F.count("*") / FAMILY_ROWS), F.ceil(F.sum("n") * 8 / FAMILY_BYTES))
    members = look_up(families, size.agg(blocks.alias("blocks"), F.count("*").alias("n")), ["family"], "id")
    texts = rows.join(members.hint("merge"), "id").select("id", "family", "blocks", _sets(words)("text").alias("shingles"))
    cells = in_cells(texts, "id", "blocks").repartition("family", "cell").sortWithinPartitions("family", "cell")
    found = connected_components(cells.select("family", "cell", "id", "shingles").mapInArrow(_confirm(percent), "a long, b long"))

    # a component's smallest id is also the smallest over its copies
    least = alike.join(found.withColumnRenamed("id", "same"), "same", "left")
    least = least.select("fingerprint", "n_shingles", "n", F.coalesce("component", "same").alias("component_id"))
    out = look_up(sketches, least, ["fingerprint", "n_shingles"], "id")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))

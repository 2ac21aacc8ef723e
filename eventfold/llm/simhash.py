"""SimHash near-duplicates: every pair of close fingerprints, found tile by tile.

Two fingerprints that differ in at most ``radius`` bits differ by no more than that in the
number of bits set, also when the differences of their four quarters are added up.  So
fingerprints form tiles by the numbers of bits set in their quarters, and only tiles that
close meet.  Within a pair of tiles all rows are compared by exclusive-or and bit counts.

A tile is held in bounded blocks, each in a task of its own, and its neighbours stream past.
What leaves a task is a spanning forest of the links found, never all pairs of a group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import connected_components, unite
from eventfold.llm.shared_keys import look_up
from eventfold.llm.staging import stage
from eventfold.llm.textarrays import byte_slices
from eventfold.session import ship_package

BITS, QUARTERS = 64, 4
#: Shingles hashed at once, also within one very long text.
SHINGLES_AT_ONCE = 255 << 8
#: Fingerprints of a tile that one task holds, pairs compared at once, links gathered before they are merged.
BLOCK_ROWS, PAIRS_AT_ONCE, LINKS_AT_ONCE = 1 << 17, 1 << 18, 1 << 20


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    plain = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts, ends = np.r_[0, ends[:-1]], ends - 1
    n = max(len(tokens) - words + 1, 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[k : k + SHINGLES_AT_ONCE].tolist(), ends[k : k + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], seed) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # eight counters of one byte each in a 64-bit sum: they hold up to 255 rows
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255)).view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _fingerprints(words: int, seed: int):
    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [
                fingerprint(data[a:b].tobytes(), words, seed)
                for _, data, offsets in byte_slices(batch)
                for a, b in itertools.pairwise(offsets)
            ]
            yield pa.array(found, pa.int64())

    return hashed


class Block:
    """Some fingerprints of one tile; everything else that may be close to them is shown to it."""

    def __init__(self, radius: int):
        self.radius = radius
        self.ids, self.prints, self.parent = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _close(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(own rows, shown rows) of all close pairs, in bounded numbers."""
        wide = max(PAIRS_AT_ONCE // max(len(self.prints), 1), 1)
        left, right, held = [], [], 0
        for k in range(0, len(prints), wide):
            for j in range(0, len(self.prints), PAIRS_AT_ONCE):
                apart = np.bitwise_count(self.prints[None, j : j + PAIRS_AT_ONCE] ^ prints[k : k + wide, None])
                b, a = np.nonzero(apart <= self.radius)
                left.append(a + j)
                right.append(b + k)
                held += len(a)
                if held >= LINKS_AT_ONCE:
                    yield np.concatenate(left), np.concatenate(right)
                    left, right, held = [], [], 0
        if held:
            yield np.concatenate(left), np.concatenate(right)

    def show(self, ids: np.ndarray, prints: np.ndarray, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """Links (ids, ids) that join what was apart so far; ``own`` rows are held from now on."""
        n = len(self.ids)
        if own:
            self.ids, self.prints = np.r_[self.ids, ids], np.r_[self.prints, prints]
            self.parent = np.r_[self.parent, np.arange(n, n + len(ids))]
            names, parent, shift = self.ids, self.parent, n
        else:
            names, parent, shift = np.r_[self.ids, ids], np.r_[self.parent, np.arange(n, n + len(ids))], n
        before = parent
        for a, b in self._close(prints):
            parent = unite(parent, a, b + shift)
        self.parent = parent[: len(self.ids)]
        merged = np.flatnonzero((before == np.arange(len(before))) & (parent != before))
        return names[merged], names[parent[merged]]


def _linked(radius: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the rows of each cell; a block's own rows come first in it."""
        cell, block = None, None
        for batch in batches:
            cells, shown, ids = (batch.column(c).to_numpy() for c in ("cell", "shown", "id"))
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            new = np.flatnonzero((cells[1:] != cells[:-1]) | (shown[1:] != shown[:-1])) + 1
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in itertools.pairwise([0, *new, len(cells)] if len(cells) else []):
                if cells[a] != cell:
                    cell, block = cells[a], Block(radius)
                x, y = block.show(ids[a:b], prints[a:b], own=shown[a] == 0)
                left.append(x)
                right.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return linked


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of distinct 64-bit fingerprints, (id, fingerprint), that connect
    all those at most ``radius`` bits apart."""
    width, most = BITS // QUARTERS, (1 << BITS // QUARTERS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", width * q).bitwiseAND(F.lit(most))) for q in range(QUARTERS)]
    place = [(4 * width) ** q for q in range(QUARTERS)]  # a difference never runs into the next quarter
    tile = sum(((c.cast("long") + width) * p for c, p in zip(counts, place, strict=True)), F.lit(0).cast("long"))
    rows = prints.select("id", "fingerprint", tile.alias("tile"))
    # one row for each combination of four counts from 0 to 16: fewer than 84,000
    tiles = stage(rows.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "tiles")
    near = [d for d in itertools.product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    steps = sorted(step for d in near if (step := sum(x * p for x, p in zip(d, place, strict=True))) > 0)

    rows = rows.join(F.broadcast(tiles), "tile").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    own = rows.select("tile", F.explode(F.sequence("own", F.col("blocks") - 1)).alias("block"), "own", "id", "fingerprint")
    own = own.select("tile", "block", (F.col("block") > F.col("own")).cast("int").alias("shown"), "id", "fingerprint")
    others = rows.select(F.explode(F.array(*(F.col("tile") + s for s in steps))).alias("tile"), "id", "fingerprint")
    others = others.join(F.broadcast(tiles), "tile")
    others = others.select("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("shown"), "id", "fingerprint")
    cells = own.unionByName(others).select((F.col("tile") * (1 << 32) + F.col("block")).alias("cell"), "shown", "id", "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell", "shown").mapInArrow(_linked(radius), "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, radius: int = 3, seed: int = 42) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when the SimHashes of their ``words``-word shingles differ in at most
    ``radius`` bits; ``component_id`` is the smallest id reachable over links.  Words are
    parted by ASCII white space and compared with A-Z in lower case; a text with fewer words
    than a shingle takes has its whole sequence as one, and a text without words, or null, the
    fingerprint 0, which links like any other.  A row without an id joins the component of
    rows with its fingerprint, and has none where these have no id either.  Repeated rows are
    returned each; an empty table gives no rows, and other input columns play no part whatever
    their names.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), _fingerprints(words, seed)(text_col).alias("fingerprint"))
    rows = stage(rows, "fingerprints")
    prints = stage(rows.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct-fingerprints")
    known = prints.filter("id is not null").select("id", "fingerprint")
    found = connected_components(close_fingerprints(known, radius))
    groups = prints.join(found, "id", "left").select("fingerprint", "n", F.coalesce("component", "id").alias("component_id"))
    out = look_up(rows, groups, ["fingerprint"], "id")
    return out.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

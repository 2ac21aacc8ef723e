"""Token counts by rank-synchronous merging over ragged arrays.

A SentencePiece BPE model splits a text by merging, again and again, the adjacent pair
whose joined piece has the best rank.  No piece of such a vocabulary has a word mark after
another character, so a text falls into independent pre-tokens: a run of spaces with the
characters that follow.  The distinct pre-tokens of a slice lie one after another in one
symbol array; each round applies the lowest-rank pair of every pre-token at once, and the
symbols that survive are the tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.textarrays import SpanCache, SpanHasher, byte_slices, gather_spans, runs, sums_by_text
from eventfold.session import ship_package

MARK = "▁"  # the character that stands for a space in pieces
_NONE = np.int64(1 << 40)


class PairRanks:
    """The vocabulary as arrays: symbols of single characters and ranks of adjacent pairs."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids.sort(key=lambda i: (-model.get_score(i), i))
        self.pieces = {model.id_to_piece(i): rank for rank, i in enumerate(ids)}
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that span words")
        self.bytes_for_unknown = any(model.is_byte(i) for i in range(model.get_piece_size()))
        parts = dict(self.pieces)
        for piece in self.pieces:
            for char in piece:
                parts.setdefault(char, len(parts))
        chars = sorted((ord(p), k) for p, k in parts.items() if len(p) == 1)
        self.chars = np.array([c for c, _ in chars])
        self.char_symbols = np.array([k for _, k in chars])
        self.width = np.int64(len(parts) + 1)
        pairs = sorted(
            (parts[p[:i]] * int(self.width) + parts[p[i:]], rank)
            for p, rank in self.pieces.items()
            for i in range(1, len(p))
            if p[:i] in parts and p[i:] in parts
        )
        self.keys = np.array([k for k, _ in pairs])
        self.ranks = np.array([r for _, r in pairs])
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or a huge value where the vocabulary has none."""
        out = np.full(len(left), _NONE)
        keys = left * self.width + right
        maybe = np.flatnonzero((left >= 0) & (right >= 0))
        maybe = maybe[self.seen[self._slot(keys[maybe])]]
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        hit = self.keys[at] == keys[maybe]
        out[maybe[hit]] = self.ranks[at[hit]]
        return out

    def symbols(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of each character (-1: unknown) and the tokens it makes if it stays alone."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        known = self.chars[at] == codes
        symbols = np.where(known, self.char_symbols[at], -1)
        n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        unknown = ~known | (symbols >= len(self.pieces))
        return symbols, np.where(unknown & self.bytes_for_unknown, n_bytes, 1)


def merge_counts(ranks: PairRanks, symbols: np.ndarray, cost: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Tokens left of each of ``n`` sequences; ``owner`` (sorted) has the sequence of each symbol."""
    counts = np.zeros(n, np.int64)
    pair = np.full(len(symbols), _NONE)
    same = owner[:-1] == owner[1:]
    pair[:-1][same] = ranks.of(symbols[:-1][same], symbols[1:][same])
    while len(symbols):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        size = np.diff(np.r_[first, len(owner)])
        least = np.minimum.reduceat(pair, first)
        ended = least == _NONE
        if ended.any():
            gone = np.repeat(ended, size)
            counts += np.bincount(owner[gone], cost[gone], n).astype(np.int64)
            symbols, cost, owner, pair, size, least = symbols[~gone], cost[~gone], owner[~gone], pair[~gone], size[~ended], least[~ended]
            if not len(symbols):
                break
        at = np.flatnonzero(pair == np.repeat(least, size))
        # of overlapping places, the leftmost is merged, then every second one
        start = np.r_[True, np.diff(at) != 1]
        begun = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - begun) % 2 == 0]
        at = _safe(ranks, symbols, owner, pair, at)
        symbols[at], cost[at] = pair[at], 1
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        moved = at - np.arange(len(at))
        symbols, cost, owner, pair = symbols[keep], cost[keep], owner[keep], pair[keep]
        touched = np.zeros(len(symbols), bool)
        touched[moved] = touched[np.maximum(moved - 1, 0)] = True
        anew = np.flatnonzero(touched)
        pair[anew] = _NONE
        anew = anew[anew < len(symbols) - 1]
        anew = anew[owner[anew] == owner[anew + 1]]
        pair[anew] = ranks.of(symbols[anew], symbols[anew + 1])
    return counts


def _safe(ranks: PairRanks, symbols: np.ndarray, owner: np.ndarray, pair: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Merge places that one-by-one merging from the left would also reach in this rank.

    Where a merge makes a neighbouring pair of an even lower rank, that pair comes first;
    such a sequence merges only its leftmost place in this round.
    """
    own = owner[at]
    again = np.r_[False, own[1:] == own[:-1]]
    several = again | np.r_[again[1:], False]
    if not several.any():
        return at
    k = np.flatnonzero(several)
    place, joined = at[k], pair[at[k]]
    after = np.minimum(place + 2, len(symbols) - 1)
    right = np.where((place + 2 < len(symbols)) & (owner[after] == owner[place]), symbols[after], -1)
    before = np.maximum(place - 1, 0)
    touching = np.r_[False, place[1:] - place[:-1] == 2]
    left = np.where((place > 0) & (owner[before] == owner[place]), np.where(touching, joined, symbols[before]), -1)
    lower = (ranks.of(joined, right) < joined) | (ranks.of(left, joined) < joined)
    if not lower.any():
        return at
    return at[~(again & np.isin(own, owner[place[lower]]))]


@cache
def _worker(model_path: str) -> tuple[PairRanks, SpanCache]:
    return PairRanks(model_path), SpanCache()


def count_tokens(texts: pa.Array, model_path: str) -> np.ndarray:
    """Tokens of each text; null and empty texts have none."""
    ranks, known = _worker(model_path)
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
    filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    texts = pc.binary_join_element_wise(pc.if_else(pa.array(filled), " ", "").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
    out = np.zeros(len(texts), np.int64)
    for row, data, offsets in byte_slices(texts):
        if not len(data):
            continue
        blank = data == 0x20
        starts, _ = runs(blank, offsets)
        ends = np.r_[starts[1:], len(data)]
        hashes, first, inverse = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)

        def work_out(missing: np.ndarray, data=data, starts=starts, ends=ends, first=first) -> np.ndarray:
            at = first[missing]
            joined, bounds = gather_spans(data, starts[at], ends[at])
            lead = (joined & 0xC0) != 0x80
            owner = np.repeat(np.arange(len(at)), np.diff(bounds))[lead]
            symbols, cost = ranks.symbols(joined.tobytes().decode().replace(" ", MARK))
            return merge_counts(ranks, symbols, cost, owner, len(at))

        out[row : row + len(offsets) - 1] = sums_by_text(known.fill(hashes, work_out)[inverse], starts, offsets)
    return out


def n_tokens(spark, text: Column | str, model_path: str) -> Column:
    """Number of tokens of a text column under a SentencePiece BPE model, as a column.

    The count equals the library's encoding without begin, end or other added tokens;
    strings such as ``<s>`` inside a text are ordinary characters.  Null counts as empty.
    """
    ship_package(spark)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(count_tokens(texts, model_path))

    return counted(F.col(text) if isinstance(text, str) else text)


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096) -> DataFrame:
    """One row per input row: its id, UTF-8 bytes, tokens and whether these exceed ``limit``.

    Repeated rows stay repeated, a null id stays null, an empty table gives no rows, and
    other input columns play no part whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(docs.sparkSession, text_col, model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""SentencePiece encoding and decoding by a Viterbi pass over a trie of distinct words.

The distinct words of a slice are sorted, so that each shares its beginning with the one
before; the forward pass keeps its states on a stack and goes on from the shared prefix.  At
each character the automaton of all pieces tells which pieces end there, and the best way to
reach that point is kept.

In a unigram model the best way has the highest sum of scores.  In a BPE model a step is only
allowed where merging the two neighbouring pieces by rank would leave the border between
them; of all segmentations exactly one has only allowed steps, and it is the library's.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.textarrays import SpanCache, SpanHasher, byte_slices, gather_spans, runs
from eventfold.session import ship_package

MARK = "▁"
UNKNOWN = -1
NO_RANK = float("inf")
#: Words whose pieces a task remembers.
KNOWN_WORDS = 3 << 18
#: Piece ids decoded at once; a longer single text is decoded by itself.
SLICE_IDS = 1 << 18


class PieceAutomaton:
    """All pieces of a model; tells the pieces that end at each character of a word."""

    def __init__(self, model_path: str, unigram: bool = False):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.unigram, self.unknown = unigram, model.unk_id()
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.text = {i: p for p, i in self.ids.items()}
        self.score = {i: model.get_score(i) for i in plain}
        self.rank = {p: -self.score[i] for p, i in self.ids.items()}
        self.poor = min(self.score.values()) - 10
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        decoded = [self.text[i].replace(MARK, " ").encode() if i in self.text else b"" for i in range(size)]
        for value, i in self.bytes.items():
            decoded[i] = bytes([value])
        decoded[self.unknown] = " ⁇ ".encode()
        self.decoded, self.decoded_at = np.frombuffer(b"".join(decoded), np.uint8), np.cumsum([0, *map(len, decoded)])
        self.next: list[dict[str, int]] = [{}]
        self.ending: list[tuple] = [()]
        self.fail = [0]
        for piece, i in self.ids.items():
            state = 0
            for char in piece:
                if char not in self.next[state]:
                    self.next[state][char] = len(self.next)
                    self.next.append({})
                    self.ending.append(())
                    self.fail.append(0)
                state = self.next[state][char]
            self.ending[state] = ((i, len(piece)),)
        waiting = deque(self.next[0].values())
        while waiting:
            state = waiting.popleft()
            for char, child in self.next[state].items():
                back = self.fail[state]
                while back and char not in self.next[back]:
                    back = self.fail[back]
                self.fail[child] = self.next[back].get(char, 0)
                waiting.append(child)
            self.ending[state] += self.ending[self.fail[state]]
        self.steps = [dict(x) for x in self.next]
        self.allowed: dict[int, bool] = {}
        self.width, self.size = size, [len(self.text.get(i, "")) for i in range(size)]

    def step(self, state: int, char: str) -> int:
        back = state
        while back and char not in self.next[back]:
            back = self.fail[back]
        self.steps[state][char] = found = self.next[back].get(char, 0)
        return found

    def merged(self, text: str) -> list[str]:
        """The pieces that merging by rank leaves of a short text."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            ranks = [rank.get(a + b, NO_RANK) for a, b in pairwise(parts)]
            least = min(ranks)
            if least == NO_RANK:
                break
            k = ranks.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, before: int, piece: int, pair: int) -> bool:
        """Whether merging by rank leaves the border between two neighbouring pieces."""
        left, right = self.text[before], self.text[piece]
        self.allowed[pair] = found = self.merged(left + right) == [left, right]
        return found

    def encode_sorted(self, words: list[str], shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of sorted words in one array, and where each word begins in it.

        ``shared`` has the number of characters that a word has in common with the one before.
        """
        room = max(map(len, words), default=0) + 1
        states, last, total = [0] * room, [UNKNOWN] * room, [0.0] * room
        forward = self._best_scores if self.unigram else self._merge_borders
        size, flat, ends = self.size, [], [0]
        for word, depth in zip(words, shared, strict=True):
            forward(word, depth, states, last, total)
            ids, at = [], len(word)
            while at:
                piece = last[at]
                if piece == UNKNOWN:
                    ids.extend([self.bytes[b] for b in reversed(word[at - 1].encode())] if self.bytes else [self.unknown])
                    at -= 1
                else:
                    ids.append(piece)
                    at -= size[piece]
            ids.reverse()
            flat += ids
            ends.append(len(flat))
        return np.array(flat, np.int32), np.array(ends)

    def _merge_borders(self, word: str, depth: int, states: list[int], last: list[int], total: list[float]) -> None:
        """Forward pass of a BPE model: the one piece that may end at each character."""
        steps, ending, allowed, width = self.steps, self.ending, self.allowed, self.width
        state = states[depth]
        for at in range(depth + 1, len(word) + 1):
            new = steps[state].get(word[at - 1])
            state = states[at] = self.step(state, word[at - 1]) if new is None else new
            last[at] = UNKNOWN
            for i, size in ending[state]:
                before = last[at - size]
                if at > size and before != UNKNOWN:
                    fits = allowed.get(pair := before * width + i)
                    if not (self.may_follow(before, i, pair) if fits is None else fits):
                        continue
                last[at] = i
                break

    def _best_scores(self, word: str, depth: int, states: list[int], last: list[int], total: list[float]) -> None:
        """Forward pass of a unigram model: the piece on the way with the highest score."""
        state = states[depth]
        for at in range(depth + 1, len(word) + 1):
            new = self.steps[state].get(word[at - 1])
            state = states[at] = self.step(state, word[at - 1]) if new is None else new
            last[at], total[at] = UNKNOWN, total[at - 1] + self.poor
            for i, size in self.ending[state]:
                score = total[at - size] + self.score[i]
                if score > total[at]:
                    last[at], total[at] = i, score


@cache
def _worker(model_path: str, unigram: bool) -> tuple[PieceAutomaton, "KnownWords"]:
    return PieceAutomaton(model_path, unigram), KnownWords()


class KnownWords:
    """Pieces of words already encoded: all ids in one array, and each word's place in it."""

    def __init__(self):
        self.places, self.ids = SpanCache(KNOWN_WORDS), np.zeros(0, np.int32)

    def add(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        places = np.stack([ends[:-1], ends[1:]], axis=1) + len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        return places


def _shared(words: list[str]) -> list[int]:
    """Length of the beginning that each word has in common with the one before."""
    size = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    start = np.cumsum(size) - size
    out, pair, depth = np.zeros(len(words), int), np.arange(1, len(words)), 0
    while len(pair := pair[(size[pair] > depth) & (size[pair - 1] > depth)]):
        pair = pair[codes[start[pair] + depth] == codes[start[pair - 1] + depth]]
        depth += 1
        out[pair] = depth
    return out.tolist()


def encode(texts: pa.Array, model_path: str, unigram: bool = False) -> pa.ListArray:
    """Piece ids of each text, as the library gives them without begin and end."""
    automaton, known = _worker(model_path, unigram)
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
    texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
    flat, sizes = [], []
    for _, data, offsets in byte_slices(texts):
        starts, _ = runs(data == 0x20, offsets)
        ends = np.r_[starts[1:], len(data)] if len(starts) else starts
        hashes, first, inverse = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(known.places.keys) + len(hashes) > KNOWN_WORDS:
            known.__init__()

        def work_out(missing: np.ndarray, raw=data.tobytes(), begin=starts[first], end=ends[first]) -> np.ndarray:
            words = [raw[a:b].decode().replace(" ", MARK) for a, b in zip(begin[missing].tolist(), end[missing].tolist(), strict=True)]
            order = sorted(range(len(words)), key=words.__getitem__)
            words = [words[k] for k in order]
            places = np.empty((len(words), 2), np.int64)
            places[order] = known.add(*automaton.encode_sorted(words, _shared(words)))
            return places

        places = known.places.fill(hashes, work_out)[inverse]
        ids, places = gather_spans(known.ids, places[:, 0], places[:, 1])
        flat.append(ids)
        sizes.append(np.diff(places[np.searchsorted(starts, offsets)]))
    ids = np.concatenate(flat) if flat else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))] if sizes else [0], pa.int32()), pa.array(ids))


def decode(ids: pa.ListArray, model_path: str, unigram: bool = False) -> pa.Array:
    """The text of each list of piece ids; bytes that aren't UTF-8 become U+FFFD."""
    automaton, _ = _worker(model_path, unigram)
    out, row = [], 0
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    while row < len(ids):
        done = ends[row - 1] if row else 0
        stop = max(int(np.searchsorted(ends, done + SLICE_IDS, "right")), row + 1)
        part = ids.slice(row, stop - row)
        flat, size, row = part.flatten().to_numpy(zero_copy_only=False), np.diff(ends[row:stop], prepend=done), stop
        joined, places = gather_spans(automaton.decoded, automaton.decoded_at[flat], automaton.decoded_at[flat + 1])
        raw, at = joined.tobytes(), places[np.r_[0, np.cumsum(size)]]
        out.extend(raw[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at[:-1], at[1:], strict=True))
    return pa.array(out, pa.string())


def piece_ids(spark: SparkSession, text: Column | str, model_path: str, unigram: bool = False) -> Column:
    """Piece ids of a text column as an array column; null and empty texts have none."""
    ship_package(spark)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encode(texts, model_path, unigram)

    return encoded(F.col(text) if isinstance(text, str) else text)


def piece_text(spark: SparkSession, ids: Column | str, model_path: str, unigram: bool = False) -> Column:
    """Text of a column of piece ids; a null array gives an empty text."""
    ship_package(spark)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield decode(lists, model_path, unigram)

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", unigram: bool = False) -> DataFrame:
    """One row per input row: id, ``piece_ids``, ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding gives the text back (null: empty); only a text that
    holds the word mark itself, which reads as a space, differs.  Repeated rows and null ids
    stay, an empty table gives no rows, and other input columns play no part.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = encode(texts, model_path, unigram)
            yield pa.StructArray.from_arrays([ids, pc.equal(decode(ids, model_path, unigram), texts.cast(pa.string()))], ["piece_ids", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), encoded(F.coalesce(text_col, F.lit(""))).alias("found"))
    ids = F.col("found.piece_ids")
    return rows.select(F.col("id").alias(id_col), ids.alias("piece_ids"), F.size(ids).cast("long").alias("n_pieces"), "found.restored")

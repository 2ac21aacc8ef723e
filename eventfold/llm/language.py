"""Language identification by unigram pieces, summed over all segmentations.

For each language the model holds a probability for every piece of a fixed public
vocabulary.  The likelihood of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; a forward pass gives that sum without listing the cuts.
The probabilities are learned from labelled texts by expectation maximisation, whose
expected counts come from the same lattice passed forward and backward.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.textarrays import SpanCache, SpanHasher, byte_slices, gather_spans, hash_strings, runs, sums_by_text
from eventfold.session import ship_package

UNDETERMINED = "und"
#: Pieces of more bytes are not used; longer words are first parted where no piece lies across.
LONGEST = 32
#: Positions of a very long word that are weighed at once.
POSITIONS = 1024
_START = np.uint64(0x5851F42D4C957F2D)  # sets pieces that begin a word apart from inner ones
_INNER = np.uint64(0x2545F4914F6CDD1D)  # marks parts of a word that don't begin it
_MARK = "▁"

_letters = np.zeros(256, bool)
_letters[np.r_[ord("a") : ord("z") + 1, 0x80:0x100]] = True


class Pieces:
    """Lower-cased pieces of a public vocabulary: those that begin a word and inner ones."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        starts, inner = set(), set()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).lower()
            body = piece.removeprefix(_MARK).encode()
            if body and not model.is_byte(i) and _letters[np.frombuffer(body, np.uint8)].all() and len(body) <= LONGEST:
                (starts if piece[0] == _MARK else inner).add(body)
        hashes = np.concatenate([hash_strings(sorted(starts)) ^ _START, hash_strings(sorted(inner))])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.longest = max(map(len, starts | inner))
        self.size = len(hashes)  # one more id stands for any single byte
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that are pieces, and their ids."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), self.size - 1)
        hit = self.hashes[at] == hashes[maybe]
        return maybe[hit], at[hit]


class Lattice:
    """Every piece that matches somewhere in a batch of words, ordered by where it ends.

    ``marks`` says of each word whether it begins one (``_START``) or goes on (``_INNER``).
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray):
        self.order = np.argsort(starts - ends, kind="stable")  # longest word first
        starts, ends, marks = starts[self.order], ends[self.order], marks[self.order]
        self.length = ends - starts
        self.reach = int(self.length.max(initial=0))
        span, self.edges = SpanHasher(data), []
        for end in range(1, self.reach + 1):
            n = int(np.searchsorted(-self.length, -end, "right"))  # words at least this long
            for size in range(1, min(end, pieces.longest) + 1):
                hashes = span(starts[:n] + (end - size), starts[:n] + end)
                words, ids = pieces.find(hashes)
                self.edges.append((end, size, words, ids))
                if size == end:
                    self.edges.append((end, size, *pieces.find(hashes ^ marks[:n])))
            self.edges.append((end, 1, np.arange(n), np.full(n, pieces.size)))

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Summed probability of each prefix: [position, word, language]."""
        alpha = np.zeros((self.reach + 1, len(self.length), chance.shape[1]))
        alpha[0] = 1
        for end, size, words, ids in self.edges:
            alpha[end, words] += alpha[end - size, words] * chance[ids]
        return alpha

    def likelihood(self, chance: np.ndarray) -> np.ndarray:
        """Log of each word's probability, in the order the words were given."""
        out = np.empty((len(self.length), chance.shape[1]))
        out[self.order] = np.log(self.forward(chance)[self.length, np.arange(len(self.length))])
        return out

    def expected(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of the weighted words."""
        alpha, beta = self.forward(chance[:, None]), np.zeros((self.reach + 1, len(self.length)))
        last = self.length, np.arange(len(self.length))
        beta[last] = weight[self.order] / alpha[last][:, 0]
        counts = np.zeros(len(chance))
        for end, size, words, ids in reversed(self.edges):
            flow = beta[end, words] * chance[ids]
            beta[end - size, words] += flow
            counts += np.bincount(ids, flow * alpha[end - size, words, 0], len(chance))
        return counts


def _words(pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and mark of each run of letters.

    A long run is parted wherever no piece of the vocabulary lies across, as between most
    characters of scripts without spaces.  The sum over its segmentations is then the product
    of the sums of its parts, so nothing changes but the work.
    """
    starts, ends = runs(_letters[data], offsets)
    long = np.flatnonzero(ends - starts > LONGEST)
    if not len(long):
        return starts, ends, np.full(len(starts), _START)
    joined, first, last = _cut(data, starts[long], ends[long])
    span, place, stop = SpanHasher(joined), np.arange(len(joined)), np.repeat(last, last - first)
    across = np.zeros(len(joined) + 1, np.int64)
    for size in range(2, pieces.longest + 1):
        at = place[place + size <= stop]
        begins = first[first + size <= last]
        found = np.r_[at[pieces.find(span(at, at + size))[0]], begins[pieces.find(span(begins, begins + size) ^ _START)[0]]]
        across += np.bincount(found + 1, minlength=len(across)) - np.bincount(found + size, minlength=len(across))
    free = np.cumsum(across)[:-1] == 0
    free[first] = False
    cuts = np.flatnonzero(free)
    cuts += (starts[long] - first)[np.searchsorted(first, cuts, "right") - 1]
    begin = np.r_[starts, cuts]
    order = np.argsort(begin, kind="stable")
    end = np.sort(np.r_[ends, cuts])  # every cut ends one part and begins the next
    return begin[order], end, np.r_[np.full(len(starts), _START), np.full(len(cuts), _INNER)][order]


def long_likelihood(pieces: Pieces, word: np.ndarray, mark: np.uint64, chance: np.ndarray) -> np.ndarray:
    """Log probability of one word of any length: the forward pass with only the last positions held."""
    reach, span, total = pieces.longest, SpanHasher(word), np.zeros(chance.shape[1])
    held = np.zeros((reach + POSITIONS, chance.shape[1]))
    held[reach - 1] = 1
    for first in range(0, len(word), POSITIONS):
        ends = np.arange(first + 1, min(first + POSITIONS, len(word)) + 1)
        weight = np.zeros((len(ends), reach, chance.shape[1]))
        weight[:, -1] = chance[-1]
        for size in range(1, min(reach, len(word)) + 1):
            inside = np.flatnonzero(ends >= size)
            at, ids = pieces.find(span(ends[inside] - size, ends[inside]))
            weight[inside[at], -size] += chance[ids]
            if first == 0:
                for i in pieces.find(span(np.array([0]), np.array([size])) ^ mark)[1]:
                    weight[size - 1, -size] += chance[i]
        for k in range(len(ends)):
            now = (held[k : k + reach] * weight[k]).sum(axis=0)
            held[k + reach] = now
            if k % 16 == 15 or k == len(ends) - 1:  # keep the numbers in range
                held[k + 1 : k + reach + 1] /= now
                total += np.log(now)
        held[:reach] = held[len(ends) : len(ends) + reach].copy()
    return total


@cache
def _pieces(model_path: str) -> Pieces:
    return Pieces(model_path)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, a probability for each piece and language, and an id for caches."""

    vocabulary: str
    languages: tuple[str, ...]
    chance: np.ndarray
    key: str


def learn_languages(
    labelled: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang", per_language: int = 500, text_bytes: int = 20000, passes: int = 4
) -> LanguageModel:
    """Learn piece probabilities from a bounded sample of labelled texts.

    About ``per_language`` texts of each language are taken by a hash of the text, so copies
    and storage order don't matter.  Texts of over ``text_bytes`` bytes fill up what shorter
    ones leave free, each with its first ``text_bytes`` characters.  Rows with a null text or
    language are not used.  The model's size follows the vocabulary and the number of
    languages only.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null")
    short = F.octet_length("text") <= text_bytes
    found = rows.groupBy("lang").agg(F.count_if(short).alias("n"), F.count_if(~short).alias("n_long")).collect()
    if not found:
        return LanguageModel(vocabulary, (), np.zeros((0, 0)), "")

    def share(wanted: dict[str, float]) -> Column:
        return F.create_map(*(F.lit(x) for lang, part in wanted.items() for x in (lang, int(min(1, part) * (1 << 30)))))[F.col("lang")]

    of_short = share({r.lang: per_language / max(r.n, 1) for r in found})
    of_long = share({r.lang: max(per_language - r.n, 0) / max(r.n_long, 1) for r in found})
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.when(short, of_short).otherwise(of_long))
    sample = sample.select(F.substring("text", 1, text_bytes).alias("text"), "lang")

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pieces = _pieces(vocabulary)
        data = " ".join(group["text"]).lower().encode()
        data = np.frombuffer(data, np.uint8)
        starts, ends, marks = _words(pieces, data, np.array([0, len(data)]))
        usual = ends - starts <= LONGEST
        starts, ends, marks = starts[usual], ends[usual], marks[usual]
        _, first, n = np.unique(SpanHasher(data)(starts, ends) ^ marks, return_index=True, return_counts=True)
        chance, blocks = np.full(pieces.size + 1, 1 / (pieces.size + 1)), range(0, len(first), 20000)
        chance[-1] /= 256
        for _ in range(passes):
            counts = np.full(len(chance), 0.01)
            for b in blocks:
                at = first[b : b + 20000]
                counts += Lattice(pieces, *_cut(data, starts[at], ends[at]), marks[at]).expected(chance, n[b : b + 20000].astype(float))
            chance = counts / counts.sum()
            chance[-1] = max(chance[-1], 1e-4) / 256  # one id for all bytes: each has its share
        return pd.DataFrame({"lang": [key[0]], "chance": [chance.astype(np.float64)]})

    fitted = sorted(sample.groupBy("lang").applyInPandas(fit, "lang string, chance array<double>").collect())
    chance = np.array([r.chance for r in fitted]).T
    return LanguageModel(vocabulary, tuple(r.lang for r in fitted), chance, str(hash(chance.tobytes())))


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Only the bytes of the given words, and where these lie in them."""
    joined, bounds = gather_spans(data, starts, ends)
    return joined, bounds[:-1], bounds[1:]


@cache
def _known_words(key: str) -> SpanCache:
    return SpanCache(1 << 19)


def score_texts(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(index of the best language or -1, its posterior probability) for each text."""
    pieces, known = _pieces(model.vocabulary), _known_words(model.key)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not model.languages:
        return best, score
    for row, data, offsets in byte_slices(pc.utf8_lower(texts)):
        starts, ends, marks = _words(pieces, data, offsets)
        if not len(starts):
            continue
        hashes, first, inverse = np.unique(SpanHasher(data)(starts, ends) ^ marks, return_index=True, return_inverse=True)

        def work_out(missing: np.ndarray, data=data, starts=starts, ends=ends, marks=marks, first=first) -> np.ndarray:
            out = np.empty((len(missing), len(model.languages)))
            long = ends[first[missing]] - starts[first[missing]] > LONGEST
            for k in np.flatnonzero(long):
                at = first[missing[k]]
                out[k] = long_likelihood(pieces, data[starts[at] : ends[at]], marks[at], model.chance)
            usual = np.flatnonzero(~long)
            for b in range(0, len(usual), 20000):
                at = first[missing[usual[b : b + 20000]]]
                out[usual[b : b + 20000]] = Lattice(pieces, *_cut(data, starts[at], ends[at]), marks[at]).likelihood(model.chance)
            return out

        total = sums_by_text(known.fill(hashes, work_out)[inverse], starts, offsets)
        total -= total.max(axis=1, keepdims=True)
        chance = np.exp(total)
        rows = slice(row, row + len(offsets) - 1)
        best[rows], score[rows] = total.argmax(axis=1), 1 / chance.sum(axis=1)
    best[~lettered], score[~lettered] = -1, 0
    return best, score


def language_of(spark: SparkSession, text: Column | str, model: LanguageModel) -> Column:
    """A struct column: ``lang_pred`` and ``score``, from whole texts alone.

    ``und`` with score 0 where the text is null or has no letter, or the model no language.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    names = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, score = score_texts(texts, shared.value)
            yield pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang_pred", "score"])

    return identified(F.col(text) if isinstance(text, str) else text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``lang_pred`` and ``score``.

    Repeated rows and null ids stay, an empty table gives no rows, ties go to the language
    first in order, and other input columns play no part whatever their names.
    """
    found = docs.select(F.col(id_col), language_of(docs.sparkSession, text_col, model).alias("found"))
    return found.select(id_col, "found.lang_pred", "found.score")

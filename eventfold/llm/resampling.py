"""Importance resampling: draw the documents that look most like a target collection.

Features are single words and pairs of neighbours, hashed into buckets.  A bucket's gain
compares its share in the target with its share in all documents; a document's weight is the
mean gain of its features, and random noise on the weights makes taking the highest scores a
draw without replacement.

The texts of a batch are joined with a separator between them and one pass of a regular
expression finds all words.  Where a word's text begins follows from its place, which masks
pairs that would span two texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.staging import stage
from eventfold.llm.textarrays import byte_slices
from eventfold.session import ship_package

#: Digits, a-z and everything beyond ASCII; texts are in lower case already.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Parts two texts; belongs to no word.
SEPARATOR = b"\n"
#: Words handled at once, also within one very long text.
WORDS_AT_ONCE = 1 << 17


def features(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bucket of each feature, its text, the text of each word) for words in bounded numbers."""
    ends = np.cumsum([len(t) + len(SEPARATOR) for t in texts])
    found = WORD.finditer(SEPARATOR.join(texts).lower())
    before, before_text = 0, -1  # hash of the last word and a space, and that word's text
    while matches := list(islice(found, WORDS_AT_ONCE)):
        words = [m.group() for m in matches]
        text = np.searchsorted(ends, np.fromiter((m.start() for m in matches), np.int64, len(words)), "right")
        single = list(map(zlib.crc32, words))
        spaced = list(map(zlib.crc32, repeat(b" "), single))
        double = np.fromiter(map(zlib.crc32, words, [before, *spaced[:-1]]), np.int64, len(words))
        same = text == np.r_[before_text, text[:-1]]
        before, before_text = spaced[-1], text[-1]
        yield np.r_[np.array(single, np.int64), double[same]] % buckets, np.r_[text, text[same]], text


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    for row, _, offsets in byte_slices(texts):
        yield pc.fill_null(texts.slice(row, len(offsets) - 1).cast(pa.large_string()), "").cast(pa.large_binary()).to_pylist()


def bucket_counts(docs: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _slices(batch.column(0)):
                for bucket, _, _ in features(texts, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    parts = docs.select(text_col).mapInArrow(counted, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the source."""
    n, s, t = float(len(source)), float(source.sum()), float(target.sum())
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in pairs])


def _weigher(gains: np.ndarray):
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [np.zeros((0, 3), np.int64)]
            for texts in _slices(batch):
                found = np.zeros((len(texts), 3), np.int64)
                for bucket, text, word_text in features(texts, len(gains)):
                    found[:, 0] += np.bincount(word_text, minlength=len(texts))
                    found[:, 1] += np.bincount(text, minlength=len(texts))
                    found[:, 2] += np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
                found[:, 2] //= np.maximum(found[:, 1], 1)
                rows.append(found)
            columns = np.concatenate(rows).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weighed


def importance_scores(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text", buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``score`` is the weight plus noise that depends on ``seed`` and the id alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000.0 * F.log(-F.log(chance)))
    found = docs.select(F.col(id_col).alias("id"), _weigher(gains)(text_col).alias("found")).select("id", "found.*")
    return found.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text", percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` hundredths are drawn:
    those of the highest score, ties to the smaller id.  ``rank`` counts them from 1 and is
    null for all others.  A null text has no words and weighs nothing; a row without an id
    takes part and ranks before equal scores.  Repeated rows are ranked one by one.  An empty
    table gives no rows, an empty target gives weights all the same, and other input columns
    play no part whatever their names.
    """
    scores = stage(importance_scores(docs, target, id_col, text_col, target_col, buckets, seed), "scores")
    long = F.col("n_words") >= least_words
    # Scores are whole numbers between some -50,000 and 70,000: a row each at most, however
    # many documents there are.  The noise spreads copies over thousands of scores.
    levels = scores.filter(long).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    drawn = F.floor(F.sum("n").over(everything) * percent / 100)
    levels = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("higher"), drawn.alias("drawn"))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy(id_col))
    ranked = scores.filter(long).join(levels, "score").select(*scores.columns, F.when(place <= F.col("drawn"), place).alias("rank"))
    return ranked.unionByName(scores.filter(~long).withColumn("rank", F.lit(None).cast("long")))

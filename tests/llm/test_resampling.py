"""Importance resampling against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from eventfold.llm import resampling
from llm_rows import ODD_TEXTS

N = 10_000


def _buckets(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(f.encode()) % N for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(rows: list, target: list[str | None], percent: int, least: int) -> dict:
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(_buckets(text)[1])
    for text in target:
        wanted.update(_buckets(text)[1])
    s, t = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + N) / ((source[b] + 1) * (t + N))))
    out = {}
    for i, text in rows:
        n, found = _buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i in out if out[i][0] >= least), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(long[: percent * len(long) // 100], 1):
        out[i][4] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("words_at_once", [1 << 17, 7])
def test_draws_equal_plain_python(spark, monkeypatch, words_at_once):
    """Also where words are handled in parts that end inside a text."""
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", words_at_once)
    rng = random.Random(6)
    words = ["River", "bank", "über", "x1", "42", "中文", "the", "of", "Fox's", "re-use"]
    rows = [(i, " ".join(rng.choices(words[: 3 + i % 7], k=rng.randrange(60)))) for i in range(400)]
    rows += [(1000 + i, t) for i, (_, t) in enumerate(ODD_TEXTS)]
    target = ["the river bank of the fox", None, "42 of x1"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score", "'x' as rank", "'x' as n_words").repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == _expected(rows, target, 25, 20)


def test_odd_rows(spark, odd_docs, no_docs):
    found = resampling.resample(odd_docs, no_docs, percent=100, least_words=1).collect()
    assert len(found) == len(ODD_TEXTS)
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert ranks == list(range(1, 1 + sum(r.n_words > 0 for r in found)))
    assert resampling.resample(no_docs, odd_docs).count() == 0

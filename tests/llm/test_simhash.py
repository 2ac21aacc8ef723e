"""SimHash fingerprints and their groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from eventfold.llm import simhash
from eventfold.llm.components import connected_components
from llm_rows import ODD_TEXTS, SCHEMA


def _fingerprint(text: str | None, words: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    """The smallest id that each id reaches."""
    ids = np.array([i for i, _ in prints])
    values = np.array([p for _, p in prints], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    least = ids.copy()
    while True:
        new = np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == least).all():
            return dict(zip(ids.tolist(), least.tolist(), strict=True))
        least = new


def test_odd_rows(spark, odd_docs, no_docs):
    got = simhash.similar_documents(odd_docs, words=3).collect()
    want = _groups([(i, _fingerprint(t, 3)) for i, t in ODD_TEXTS if i is not None], 3)
    assert len(got) == len(ODD_TEXTS)
    texts = dict(ODD_TEXTS)
    for r in got:
        assert r.fingerprint == f"{_fingerprint(texts[r.doc_id], 3):016x}"
        assert r.component_id == want.get(r.doc_id)
    assert simhash.similar_documents(no_docs).count() == 0


def test_documents_with_few_changes_are_grouped(spark):
    rng, rows = random.Random(8), []
    for base in range(5):
        text = [f"w{rng.randrange(9000)}" for _ in range(400)]
        for _ in range(8):
            new = list(text)
            new[rng.randrange(400)] = "changed"
            rows.append((len(rows), " ".join(new)))
    docs = spark.createDataFrame([(*r, None, None, 0) for r in rows], SCHEMA)
    got = {r.doc_id: r.component_id for r in simhash.similar_documents(docs).collect()}
    assert got == _groups([(i, _fingerprint(t, 5)) for i, t in rows], 3)
    assert len(set(got.values())) < len(rows)


def test_sums_of_long_texts_do_not_run_over(monkeypatch):
    text = "a b c " * 400 + "d e f g " * 300
    want = _fingerprint(text, 3)
    for size in (255, 255 << 8):
        monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", size)
        assert simhash.fingerprint(text.encode(), 3, 42) % (1 << 64) == want


@pytest.mark.parametrize("block_rows", [1 << 17, 5])
def test_links_connect_all_close_pairs(spark, monkeypatch, block_rows):
    """Also where tiles are split into many blocks, and with chains and dense clusters."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(simhash, "LINKS_AT_ONCE", 50)
    rng, prints = random.Random(9), {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(25):
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
            prints.add(value)
    rows = list(enumerate(rng.sample(sorted(prints), len(prints))))
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in rows]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "id long, fingerprint long"), 3)
    found = dict(connected_components(links).collect())
    assert {i: found.get(i, i) for i, _ in rows} == _groups(rows, 3)
    assert links.count() <= 70 * len(rows)

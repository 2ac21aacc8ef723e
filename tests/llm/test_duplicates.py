"""Exact and near duplicates against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from eventfold.llm import exact_duplicates, near_duplicates
from eventfold.llm.components import connected_components
from eventfold.llm.shared_keys import look_up
from llm_rows import ODD_TEXTS, SCHEMA


def test_exact_duplicates(odd_docs, no_docs):
    got = exact_duplicates.exact_duplicates(odd_docs).collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i, text in ODD_TEXTS:
        groups[hashlib.sha256(plain(text).encode()).hexdigest()].append((-len(text or ""), i))
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        same = groups[row.text_sha256]
        keep = min(same, key=lambda x: (x[0], x[1] or 0))[1]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), row.doc_id == keep)
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0


def test_filters_of_all_tasks_merge_without_loss(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "RANGE_ROWS", 64)
    values = [k * 7919 << 40 for k in range(300)] * 2 + [5 << 50] * 400 + [-3, -4]
    rows = spark.createDataFrame([(v if v < 1 << 63 else v - (1 << 64),) for v in values], "f long").repartition(7)
    got = {r.fingerprint: r.n for r in exact_duplicates.repeated_fingerprints(rows, "f", len(values)).collect()}
    counts = defaultdict(int)
    for r in rows.collect():
        counts[r.f] += 1
    assert got == {f: n for f, n in counts.items() if n > 1}


def _sets(text: str | None, words: int) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + words]) for i in range(len(w) - words + 1)) if len(w) >= words else frozenset([tuple(w)] if w else [])


def _components(rows: list, words: int, percent: int) -> dict:
    sets = {i: _sets(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("rows_in_a_family", [1000, 10])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, rows_in_a_family):
    """Also where families and buckets are split into many cells."""
    monkeypatch.setattr(near_duplicates, "FAMILY_ROWS", rows_in_a_family)
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", rows_in_a_family)
    rng, rows = random.Random(4), []
    for base in range(6):
        text = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for copy in range(12 if base else 40):
            new = list(text)
            for _ in range(rng.randrange(9)):
                new[rng.randrange(len(new))] = f"e{rng.randrange(5000)}"
            rows.append((len(rows) * 3 % 101 + 1000 * base, " ".join(new)))
    rows = list(dict(rows).items())
    docs = spark.createDataFrame([(*r, None, None, 0) for r in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    assert got == _components(rows, 4, 80)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates.near_duplicates(odd_docs).collect()
    want = _components([r for r in ODD_TEXTS if r[0] is not None], 5, 80)
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (*want[row.doc_id], row.doc_id == want[row.doc_id][1])
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_signatures_within_the_threshold_share_a_key():
    """Up to the threshold, some chunk has one differing position at most."""
    rng = np.random.default_rng(1)
    for _ in range(500):
        apart = rng.choice(near_duplicates.CHUNKS * near_duplicates.PLACES, near_duplicates.THRESHOLD, replace=False)
        assert np.bincount(apart // near_duplicates.PLACES, minlength=near_duplicates.CHUNKS).min() <= 1


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_a_key_with_very_many_rows_is_spread(spark):
    rows = spark.createDataFrame([(1, k) for k in range(3000)] + [(k, k) for k in range(2, 2000)], "key long, id long")
    facts = rows.groupBy("key").count().selectExpr("key", "count as n", "key * 2 as twice").filter("key < 1000")
    found = look_up(rows, facts, ["key"], "id")
    got = {(r.key, r.id): r.twice for r in found.collect()}
    assert got == {(r.key, r.id): r.key * 2 if r.key < 1000 else None for r in rows.collect()}
    assert look_up(rows, facts, ["key"], "id", "left_semi").count() == 3000 + 998

"""The pipeline's stages keep clean documents and drop each kind of reject."""

from __future__ import annotations

import random

import corpus_pipeline
from llm_rows import ODD_TEXTS, SCHEMA


def test_every_stage_takes_effect(spark, vocabulary):
    rng = random.Random(3)
    syllables = "an er on re ti es en at th ing ou st".split()
    prose = lambda n: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n)) + "."
    # made up for the test: clean prose, then one reject for each stage
    rows = [(100 + k, prose(60)) for k in range(30)]
    near = rows[0][1].replace(" ", "  ", 3).rsplit(" ", 1)[0] + " end."
    rows += [(200, "12 34 56 78 90 12 34 56 78 90 11"), (201, "too short"), (202, rows[1][1].replace(" ", "\n")), (203, near)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, ""), "test")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(100, 130))
    assert 200 not in kept[0] and kept[0] >= clean
    assert 201 not in kept[1] and kept[1] >= clean
    assert kept[2] == clean | {203} - {202} or kept[2] == clean - {101} | {202, 203}
    assert len(kept[3]) == 30 and 203 not in kept[3]
    packed = corpus_pipeline.packed(spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == kept[3]


def test_stages_handle_odd_and_no_rows(spark, vocabulary):
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD_TEXTS], SCHEMA)
    for docs in (odd, odd.filter("false")):
        for _, apply in corpus_pipeline.STAGES:
            apply(spark, docs, "").collect()

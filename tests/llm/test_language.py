"""Held-out accuracy, the forward sum against all segmentations, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from eventfold.llm import language
from llm_rows import ODD_TEXTS, SCHEMA

# made up for the test: a few common words of each language
WORDS = {
    "en": "the of and to in is that for with as was on are this be from they have which one".split(),
    "de": "der die und das nicht ist mit auf für eine sich dem auch werden über nach wird bei einer".split(),
    "fr": "le les des est dans une que pour qui sur avec pas par plus être cette même où était".split(),
}


def test_learned_languages(spark, odd_docs, no_docs, vocabulary):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=12)), lang, None, 0) for i in range(240) for lang in [rng.choice(sorted(WORDS))]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.learn_languages(docs.filter("doc_id % 4 <> 2"), vocabulary, per_language=60)
    assert model.languages == ("de", "en", "fr")
    found = language.identify_languages(docs.filter("doc_id % 4 = 2"), model).join(docs, "doc_id")
    assert found.filter("lang_pred = lang and score between 0.5 and 1").count() == found.count() > 40

    got = language.identify_languages(odd_docs, model).collect()
    assert len(got) == len(ODD_TEXTS)
    unknown = {r.doc_id for r in got if r.lang_pred == "und"}
    assert unknown == {4, 5, 6, 8} and all(r.score == 0 for r in got if r.lang_pred == "und")
    assert language.identify_languages(no_docs, model).count() == 0
    nothing = language.learn_languages(no_docs, vocabulary)
    assert {r.lang_pred for r in language.identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations(vocabulary):
    pieces = language._pieces(vocabulary)
    word = b"nation"
    data = np.frombuffer(word, np.uint8)
    chance = np.random.default_rng(0).random((pieces.size + 1, 2)) / 100
    lattice = language.Lattice(pieces, data, np.array([0]), np.array([len(word)]), np.array([language._START]))

    def total(start: int) -> np.ndarray:
        if start == len(word):
            return np.ones(2)
        ways = np.zeros(2)
        for end in range(start + 1, len(word) + 1):
            span = language.hash_strings([word[start:end]])
            for h in [span, span ^ language._START] if start == 0 else [span]:
                for i in pieces.find(h)[1]:
                    ways += chance[i] * total(end)
            if end == start + 1:
                ways += chance[-1] * total(end)
        return ways

    assert np.allclose(np.exp(lattice.likelihood(chance)[0]), total(0))


def _whole_word(pieces, chance: np.ndarray, word: bytes) -> np.ndarray:
    """Log of the plain forward sum over a whole word, with numbers of any size."""
    prefix = [np.zeros(chance.shape[1])]
    for end in range(1, len(word) + 1):
        ways = [prefix[end - 1] + np.log(chance[-1])]
        for start in range(max(0, end - pieces.longest), end):
            span = language.hash_strings([word[start:end]])
            for h in [span, span ^ language._START] if start == 0 else [span]:
                ways += [prefix[start] + np.log(chance[i]) for i in pieces.find(h)[1]]
        prefix.append(np.logaddexp.reduce(ways))
    return prefix[-1]


def test_long_words_equal_a_forward_pass_over_the_whole(vocabulary):
    # made up for the test: a compound, one letter repeated, and scripts without spaces
    texts = ["donaudampfschifffahrtsgesellschaft" * 6, "x" * 200, "中文字符没有空格" * 12, "ภาษาไทยไม่มีช่องว่าง" * 5, "é" * 41 + "nation"]
    pieces = language._pieces(vocabulary)
    chance = np.random.default_rng(3).random((pieces.size + 1, 2)) / 1000
    model = language.LanguageModel(vocabulary, ("a", "b"), chance, "random")
    best, score = language.score_texts(pa.array(texts), model)
    for text, b, s in zip(texts, best, score, strict=True):
        total = _whole_word(pieces, chance, text.encode())
        assert b == total.argmax() and np.isclose(s, 1 / np.exp(total - total.max()).sum())
        data = np.frombuffer(text.encode(), np.uint8)
        assert np.allclose(language.long_likelihood(pieces, data, language._START, chance), total)


def test_very_long_words_and_null(vocabulary):
    model = language.LanguageModel(vocabulary, ("a", "b"), np.full((language._pieces(vocabulary).size + 1, 2), 1e-5), "flat")
    best, score = language.score_texts(pa.array(["x" * 100_000, None]), model)
    assert best.tolist() == [0, -1] and score.tolist() == [0.5, 0]


def test_long_texts_fill_up_the_sample(spark, vocabulary):
    rng = random.Random(4)
    text = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    rows = [(0, "of the", "en", None, 0), (1, "the der", "de", None, 0)] + [(2 + i, text(lang, 300), lang, None, 0) for i in range(20) for lang in ("en", "de")]
    model = language.learn_languages(spark.createDataFrame(rows, SCHEMA), vocabulary, text_bytes=500)
    best, score = language.score_texts(pa.array([text("en", 9), text("de", 9)]), model)
    assert [model.languages[b] for b in best] == ["en", "de"] and score.min() > 0.9

"""Token counts and piece ids equal the library's; unigram paths equal a full search."""

from __future__ import annotations

import random

import pyarrow as pa
import sentencepiece

from eventfold.llm import pieces, token_counts
from llm_rows import ODD_TEXTS


def _random_texts() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice("abe tion =-sé\n") for _ in range(rng.randrange(1, 120))) for _ in range(400)]


def test_counts_equal_the_library(spark, odd_docs, no_docs, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    texts = _random_texts() + ["=" * 999, " " * 70, "aaaaaaaaaaaaaaaaaaaaaaa"]
    assert token_counts.count_tokens(pa.array(texts), vocabulary).tolist() == [len(x) for x in model.encode(texts)]
    got = token_counts.token_counts(odd_docs, vocabulary).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in ODD_TEXTS]
    assert sorted(map(str, map(tuple, got))) == sorted(str((*w, w[2] > 4096)) for w in want)
    assert token_counts.token_counts(no_docs, vocabulary).count() == 0


def test_pieces_equal_the_library_and_decode(spark, odd_docs, no_docs, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    texts = _random_texts()
    ids = pieces.encode(pa.array(texts), vocabulary)
    assert ids.to_pylist() == model.encode(texts)
    assert pieces.decode(ids, vocabulary).to_pylist() == texts
    got = {(r.doc_id, r.n_pieces): r for r in pieces.encode_documents(odd_docs, vocabulary).collect()}
    for i, text in ODD_TEXTS:
        want = model.encode(text or "")
        row = got[i, len(want)]
        assert row.piece_ids == want and row.restored == ("▁" not in (text or ""))
    assert pieces.encode_documents(no_docs, vocabulary).count() == 0


def test_unigram_path_has_the_highest_score(vocabulary):
    automaton = pieces.PieceAutomaton(vocabulary, unigram=True)

    def best(word: str) -> float:
        if not word:
            return 0.0
        ways = [automaton.score[automaton.ids[word[:k]]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in automaton.ids]
        return max(ways)

    words = sorted(["▁there", "▁then", "▁theory", "▁a", "▁notion", "▁nation", "▁nations"])
    ids, ends = automaton.encode_sorted(words, pieces._shared(words))
    for word, a, b in zip(words, ends[:-1], ends[1:], strict=True):
        assert "".join(automaton.text[i] for i in ids[a:b]) == word
        assert sum(automaton.score[i] for i in ids[a:b]) == best(word)

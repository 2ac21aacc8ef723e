"""Licence notices in documents: exact phrases, and whole notices with a few errors.

A notice may differ from its known wording in some characters.  Cut into one piece more than
the errors it may have, at least one piece stays intact, so an exact search for all pieces
finds every candidate.  The regex library then matches the notice at that place within the
bound and tells the errors and the span.  Texts are compared as words in lower case with one
space between them, so line breaks and punctuation make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.textarrays import byte_slices, gather_spans, runs
from eventfold.session import ship_package

#: Phrases that count as such, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Short notices that are searched with errors, with their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "under the apache license": "apache",
    "released under the mit license": "mit",
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the bsd license": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: A notice may have one error for every so many characters.
CHARACTERS_PER_ERROR = 12

_word = np.ones(256, bool)
_word[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32

_result = pa.struct([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("phrase_labels", pa.list_(pa.string())),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int64()), ("similarity", pa.float64())]))),
])


@dataclass(frozen=True)
class Notice:
    text: str
    label: str
    errors: int
    pattern: regex.Pattern


@cache
def _search() -> tuple[ahocorasick.Automaton, list[Notice]]:
    """One automaton for all phrases and pieces of notices."""
    found: dict[str, list] = {f" {phrase} ": [label] for phrase, label in PHRASES.items()}
    notices = []
    for text, label in NOTICES.items():
        errors = len(text) // CHARACTERS_PER_ERROR
        cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found.setdefault(text[a:b], []).append((len(notices), a))
        notices.append(Notice(text, label, errors, regex.compile(f"(?b)(?:{regex.escape(text)}){{e<={errors}}}")))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    return automaton, notices


def _closest(hits: set[tuple]) -> list[tuple]:
    """Of notices found at overlapping words, the one with most words, then fewest errors, in text order."""
    kept: list[tuple] = []
    for hit in sorted(hits, key=lambda h: (-h[2], h[3], h[1], h[0])):
        if all(hit[1] >= k[1] + k[2] or k[1] >= hit[1] + hit[2] for k in kept):
            kept.append(hit)
    return sorted(kept, key=lambda h: h[1])


def scan(texts: pa.Array) -> pa.Array:
    """For each text its number of words, the places of phrases and the notices found."""
    automaton, notices = _search()
    out = []
    for _, data, offsets in byte_slices(texts):
        mask = _word[_lower[data]]
        starts, ends = runs(mask, offsets)
        first = np.searchsorted(starts, offsets)  # index of each text's first word
        n_words = np.diff(first)
        # words one after another, a space before each; an empty word closes each text
        at = first[1:]
        starts, ends = np.insert(starts, at, 0), np.insert(ends, at, 0)
        joined, place = gather_spans(np.r_[np.uint8(0x20), _lower[data]], starts, ends + 1)
        joined[place[:-1]] = 0x20
        text = joined.tobytes().decode("latin-1")
        border = first + np.arange(len(first))  # as above, with the closing words
        rows = [[int(n), [], [], {}] for n in n_words]
        for end, (size, uses) in automaton.iter(text):
            begin = end + 1 - size
            row = int(np.searchsorted(place[border], begin, "right")) - 1
            for use in uses:
                if isinstance(use, str):
                    rows[row][1].append(int(np.searchsorted(place, begin)) - int(border[row]))
                    rows[row][2].append(use)
                    continue
                k, shift = use
                notice, low, high = notices[k], int(place[border[row]]), int(place[border[row + 1]])
                low = max(low, begin - shift - notice.errors)
                if any(key[0] == k and key[1] <= begin - shift + notice.errors and begin - shift < key[2] for key in rows[row][3]):
                    continue  # inside a notice already found
                match = notice.pattern.search(text, low, min(high, begin - shift + len(notice.text) + notice.errors))
                if match:
                    a, b = (int(np.searchsorted(place, x, "right")) - 1 - int(border[row]) for x in (match.start() + (text[match.start()] == " "), match.end() - 1))
                    errors = sum(match.fuzzy_counts)
                    rows[row][3][(k, *match.span())] = (notice.label, a, b - a + 1, errors, 1 - errors / len(notice.text))
        for n, places, labels, hits in rows:
            found = [dict(zip(("label", "first_word", "n_words", "errors", "similarity"), x, strict=True)) for x in _closest(set(hits.values()))]
            out.append({"n_words": n, "n_phrases": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None), "phrase_labels": sorted(set(labels)), "notices": found})
    return pa.array(out, _result)


def license_notices(docs: DataFrame, text: Column | str = "text") -> Column:
    """A struct column: ``n_words``, places of exact phrases (``n_phrases``, ``first_word``,
    ``last_word``, ``phrase_labels``) and ``notices`` with label, span in words and errors."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, notices array<struct<label: string, first_word: long, n_words: long, errors: long, similarity: double>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield scan(texts)

    return scanned(F.col(text) if isinstance(text, str) else text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the fields of ``license_notices``.

    A null text is empty: no words, no places (null), no labels.  Repeated rows and null ids
    stay, an empty table gives no rows, and other input columns play no part.
    """
    return docs.select(F.col(id_col), license_notices(docs, text_col).alias("found")).select(id_col, "found.*")

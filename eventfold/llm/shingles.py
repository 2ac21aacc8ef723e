"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventfold.llm.textarrays import SpanHasher, byte_slices, mix, runs

_plain = np.ones(256, bool)
_plain[[0x20, *range(0x09, 0x0E)]] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    Words are parted by ASCII white space and compared with A-Z in lower case.  A text with
    fewer words than a shingle takes has its whole sequence as one; without words, none.
    """
    for _, data, offsets in byte_slices(texts):
        starts, ends = runs(_plain[data], offsets)
        hashes = SpanHasher(_lower[data])(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        bounds = np.searchsorted(starts, offsets)
        whole = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            whole = (whole + hashes[k : k + len(whole)]) * np.uint64(0xD6E8FEB86659FD93)
        whole = mix(whole)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= words:
                yield np.unique(whole[a : b - words + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for k in range(a, b):
                    short = mix(short ^ hashes[k])
                yield short
            else:
                yield np.zeros(0, np.uint64)

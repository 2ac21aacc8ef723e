"""Rows that every operator must handle, and the public vocabulary."""

from __future__ import annotations

import os

import pytest

from llm_rows import ODD_TEXTS, SCHEMA

@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with further columns whose names clash with those of results."""
    rows = [(i, t, None if k % 3 else "en", None, 0) for k, (i, t) in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("n_words", "kept", "score", "n_tokens", "shard", "batch", "id", "fingerprint", "n_shingles", "size"):
        docs = docs.selectExpr("*", f"'clash' as {name}")
    return docs


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")

"""Fill-in-the-middle texts against plain Python, and the way back."""

from __future__ import annotations

import hashlib
import re

from eventfold.llm import infilling
from llm_rows import ODD_TEXTS


def _expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark, odd_docs, no_docs):
    # made up for the test: marks and parts of marks inside texts, white space at both ends
    odd = ["a <P> b", "x <S", "P> y <", "<M", " \n lead and trail \n ", "é 中 文 😀 ÿ þ", "one"]
    rows = ODD_TEXTS + [(1000 + k, odd[k % len(odd)]) for k in range(140)]
    extra = spark.createDataFrame(rows[len(ODD_TEXTS) :], "doc_id long, text string").selectExpr("doc_id", "text", "'x' as n", "'x' as output")
    docs = odd_docs.selectExpr("doc_id", "text", "'x' as n", "'x' as output").unionByName(extra)
    found = infilling.fill_in_middle(docs)
    got = found.withColumn("back", infilling.restored("output", "form")).collect()
    want = [_expected(*r) for r in rows]
    assert sorted(map(repr, (tuple(r)[:-1] for r in got))) == sorted(map(repr, want))
    assert {"plain", "spm", "psm"} == {r.form for r in got}
    assert sorted(r.back for r in got) == sorted(t or "" for _, t in rows)
    assert infilling.fill_in_middle(no_docs).count() == 0


def test_shares_follow_the_parameters(odd_docs):
    always = infilling.fill_in_middle(odd_docs, percent=100, suffix_first=0).collect()
    assert {r.form for r in always if r.n and "<s>" not in r.output} == {"psm"}
    assert {r.form for r in infilling.fill_in_middle(odd_docs, percent=0).collect()} == {"plain"}

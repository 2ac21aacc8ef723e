"""Licence notices, quality rules, packing, shards and archives."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from eventfold.llm import licenses, packing, quality, sharding, warc
from eventfold.llm.staging import stage
from llm_rows import ODD_TEXTS


def test_notices_with_errors_and_exact_phrases(odd_docs, no_docs):
    # made up for the test: licence lines with spelling mistakes
    texts = ["Code is Licensed under-the Apach License,\n verson 2.0", "MIT License, mit\nlicense", "the smit license", "relesed under the MIT license now", None]
    got = licenses.scan(pa.array(texts)).to_pylist()
    assert [(r["n_words"], r["n_phrases"], r["first_word"], r["last_word"], r["phrase_labels"]) for r in got] == [
        (10, 0, None, None, []), (4, 2, 0, 2, ["mit"]), (3, 0, None, None, []), (6, 1, 3, 3, ["mit"]), (0, 0, None, None, [])]
    assert [(n["label"], n["first_word"], n["n_words"], n["errors"]) for r in got for n in r["notices"]] == [("apache", 2, 8, 2), ("mit", 0, 5, 1)]
    rows = {(r.doc_id, r.n_words) for r in licenses.scan_licenses(odd_docs).collect()}
    assert rows == {(i, len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()))) for i, t in ODD_TEXTS}
    assert licenses.scan_licenses(no_docs).count() == 0


def test_notices_with_other_lead_ins_and_spellings():
    # made up for the test: common wordings, then words that only look alike
    wordings = {"licensed under the bsd license": "bsd", "licensed under the mozilla public license": "mpl", "licensed under the mit licence": "mit",
                "under the terms of the gnu general public licence": "gpl", "available under the Apache Licence": "apache",
                "under the GNU Lesser General Public Licence": "lgpl", "under the new licence": None, "the general public licensed it": None}
    got = licenses.scan(pa.array(list(wordings))).to_pylist()
    assert [r["notices"][0]["label"] if r["notices"] else None for r in got] == list(wordings.values())


def _figures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_figures_and_verdicts(spark, odd_docs, no_docs):
    rows = [(100, "a b c d e f a b c d e g a b c d e"), (101, "x\nx\n \nx\ny # $ |"), (102, "a a a a a a a"), (103, "one two three four five")]
    docs = odd_docs.select("doc_id", "text", "kept").unionByName(spark.createDataFrame([(*r, "") for r in rows], "doc_id long, text string, kept string"))
    got = quality.quality_verdicts(docs).collect()
    figures = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert figures == Counter((i, *_figures(t)) for i, t in [*ODD_TEXTS, *rows])
    assert {r.doc_id for r in got if r.kept} == {1, 2, 3, None}
    assert quality.quality_verdicts(no_docs).count() == 0


def _kept(spark, texts: list[str]) -> list[bool]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.kept for r in sorted(quality.quality_verdicts(docs, order=list(quality.RULES)).collect())]


def test_repeated_lines_weigh_by_their_characters(spark):
    # made up for the test: a short line twice around prose, and short lines that make up most of a text
    prose = "The river rose overnight and the lower meadow was under water by the time the farmer woke."
    menu = "\n".join(f"{k}\nHome page" for k in ("alpha", "beta", "gamma", "delta", "epsilon", "zeta"))
    assert _kept(spark, [f"Read more\n{prose}\nRead more", menu]) == [True, False]


def test_vowel_marks_count_as_letters(spark):
    # made up for the test: plain sentences in Hindi and Tamil, then figures with few letters
    hindi = "हिन्दी में लिखी हुई किताबें पढ़ने से बच्चों की भाषा और भी अच्छी होती है।"
    tamil = "நாங்கள் நேற்று மாலையில் கடற்கரைக்குச் சென்று நண்பர்களுடன் நீண்ட நேரம் பேசிக்கொண்டிருந்தோம் பின்னர் வீட்டிற்குத் திரும்பினோம்."
    letters = lambda t: sum(c.isalpha() for c in t) / len("".join(t.split()))
    assert letters(hindi) < 0.6 and letters(tamil) < 0.6
    assert _kept(spark, [hindi, tamil, "row 1 22 333 4444 55555 12:30 13:45 14:50 99 100"]) == [True, True, False]


def test_windows_with_close_hashes_stay_apart_in_long_texts(spark):
    # made up for the test: the hashes of the two windows of five words differ in their last digits only
    close = ["25509232 a b c d", "58322015 a b c d"]
    text = " ".join([close[0], *(f"w{k}" for k in range(99_990)), close[1]])
    docs = spark.createDataFrame([(text,), (f"{text} {close[0]}",)], "text string")
    got = docs.select(quality.words_in_repeats(quality.words_of(docs.text)).alias("n")).collect()
    assert [r.n for r in got] == [0, 10]


def test_the_order_of_rules_does_not_change_the_verdict(odd_docs):
    docs, seen = odd_docs.select("doc_id", "text"), set()
    for order in (list(quality.RULES), list(quality.RULES)[::-1]):
        seen.add(tuple(sorted(str((r.doc_id, r.kept)) for r in quality.quality_verdicts(docs, order=order).collect())))
    assert len(seen) == 1


def test_bucket_borders_have_the_least_padding():
    lengths, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])
    padding = lambda borders: sum(n * (min(b for b in borders if b >= x) - x) for x, n in zip(lengths, counts, strict=True))
    best = min(padding([*c, 20]) for c in itertools.combinations(lengths[:-1], 2))
    assert padding(packing.bucket_borders(lengths, counts, 3)) == best


def test_packed_batches_cover_all_tokens_within_the_budget(spark):
    sizes = [(k, k * 37 % 300) for k in range(500)] + [(None, 40), (900, None), (7, 259), (901, 5000)]
    got = packing.pack(spark.createDataFrame(sizes, "doc_id long, n long"), "n", longest=256, budget=1024, buckets=4).collect()
    assert sum(r.n_tokens for r in got) == sum(n or 0 for _, n in sizes)
    assert [r.first_token for r in sorted((r for r in got if r.doc_id == 901), key=lambda r: r.part)] == list(range(0, 5000, 256))
    batches = defaultdict(list)
    for r in got:
        assert (r.batch is None) == (r.n_tokens == 0)
        if r.batch:
            batches[r.batch].append(r)
    assert all(len({r.padded_to for r in b}) == 1 and len(b) * b[0].padded_to <= 1024 for b in batches.values())
    full = Counter(b[0].padded_to for b in batches.values() if len(b) < 1024 // b[0].padded_to)
    assert max(full.values(), default=0) <= 1
    assert packing.pack(spark.createDataFrame([], "doc_id long, n long"), "n").count() == 0


def test_shards_fit_and_split_only_where_needed(spark, odd_docs, no_docs):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) as text")
    sizes = defaultdict(int)
    for r in sharding.assign_shards(docs, 4000).collect():
        sizes[r.shard] += r.n_bytes
    assert max(sizes.values()) <= 4000
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in itertools.pairwise(names))
    other = lambda s: s[:-1] + "10"[int(s[-1])]
    assert all(sizes[s] + sizes[other(s)] > 4000 for s in names if other(s) in sizes)
    odd = sharding.assign_shards(odd_docs, 6000).collect()
    assert len(odd) == len(ODD_TEXTS) and sum(r.n_bytes for r in odd) == sum(len((t or "").encode()) for _, t in ODD_TEXTS)
    assert len({r.shard for r in odd if r.n_bytes > 6000}) == 1
    assert sharding.assign_shards(no_docs, 10).count() == 0


def test_archives_give_every_record_once_for_any_range(spark, tmp_path):
    # made up for the test: copies, text that looks like gzip or a header, line breaks in a URI
    pages = [(1, "http://a/", "p" * 2000), (2, "http://b/\r\nWARC-Type: x", "p" * 2000), (3, None, None), (4, "u", "short"), (5, "u", "short"),
             (6, "u", "\x1f\x8b\x08 WARC/1.1\r\n\r\n é" * 90), (7, "u", "".join(chr(33 + k * k % 90) for k in range(40000))), (None, "u", "q" * 1500)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.as_revisits(docs, "page_id", "html", least_bytes=1000)
    rows = rows.selectExpr("coalesce(cast(page_id as string), 'none') as record_id", "url as uri", "html as payload", "cast(refers_to as string) as refers_to")
    archives = stage(warc.write_archives(rows.repartition(2), str(tmp_path / "warc"), "2025-01-01T00:00:00Z"), "manifest")
    for size in (50, 700, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(spark, archives, range_bytes=size).collect()}
        assert len(got) == len(pages)
        for i, _, html in pages:
            r, data = got[str(i) if i else "none"], (html or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", "2") if i == 1 else ("response", None))
            assert i == 1 or bytes(r.payload) == data
    none = stage(warc.write_archives(rows.filter("false"), str(tmp_path / "none"), "x"), "manifest")
    assert warc.read_archives(spark, none).count() == 0


def test_archives_of_the_older_version_are_read(spark, tmp_path):
    # made up for the test: an archive as a crawler writes it, with a description first
    def member(kind: str, content_type: str, block: bytes, **more: str) -> bytes:
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
        lines += [f"{k.replace('_', '-')}: {v}" for k, v in more.items()]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n"
    data = member("warcinfo", "application/warc-fields", b"software: none\r\n")
    data += member("response", "application/http; msgtype=response", http + b"hello")
    data += member("revisit", "application/http; msgtype=response", http, WARC_Payload_Digest="sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N")
    path = tmp_path / "old.warc.gz"
    path.write_bytes(data)
    archives = spark.createDataFrame([(str(path), len(data))], "path string, n_bytes long")
    got = {r.record_type: r for r in warc.read_archives(spark, archives, range_bytes=100).collect()}
    assert {k: r.payload and bytes(r.payload) for k, r in got.items()} == {"warcinfo": b"software: none\r\n", "response": b"hello", "revisit": None}
    assert got["revisit"].payload_digest == got["response"].payload_digest and got["revisit"].payload_bytes == 5

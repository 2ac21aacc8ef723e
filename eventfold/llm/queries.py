"""The operators applied to the tables of a folder: one function of (spark, folder) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm import (
    exact_duplicates, infilling, language, licenses, near_duplicates, packing, pieces, quality, resampling, sharding, simhash, token_counts, warc,
)
from eventfold.llm.staging import stage
from eventfold.session import scratch_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The public SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(id_col: str = "doc_id"):
    """A quarter of the documents, by id, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model learned from those not held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(~held_out()), vocabulary())
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document and mark those over a context of 4,096."""
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles agree to 80 % or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical but for white space."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the text of every document by the quality rules."""
    found = quality.quality_verdicts(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a shard of at most 64 MB of text."""
    return sharding.assign_shards(_table(spark, folder, "documents"), limit=64 << 20).select("doc_id", "shard", "n_bytes")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into batches of 65,536 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Count the tokens of documents and pack them."""
    return packing.pack(token_counts.token_counts(docs, vocabulary()), "n_tokens")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence phrases and notices in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    labels = F.array_sort(F.array_union("phrase_labels", F.transform("notices", lambda n: n["label"])))
    closest = F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(closest).alias("score"), "notices",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into piece ids and check that decoding restores it."""
    return pieces.encode_documents(_table(spark, folder, "documents"), vocabulary())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list their records."""
    pages = warc.as_revisits(_table(spark, folder, "pages").select("page_id", "url", "html"), "page_id", "html", least_bytes=1000)
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = pages.select(name("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"), name("refers_to").alias("refers_to"))
    target = f"{scratch_root(spark)}/archives-{uuid.uuid4().hex}"
    archives = stage(warc.write_archives(rows, target, date="2025-01-01T00:00:00Z"), "manifest")
    found = warc.read_archives(spark, archives, with_payload=False)
    number = lambda c: F.regexp_extract(c, "([0-9-]+)$", 1).cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange half of the documents for filling in their middle, with digests of what came out
    and of the text restored from it."""
    found = infilling.fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda c: F.sha2(c, 256)
    back = infilling.restored("output", "form")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(back).alias("restored_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the quarter of the documents that looks most like the benchmark's texts."""
    found = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles differ in three bits or fewer."""
    return simhash.similar_documents(_table(spark, folder, "documents"), words=3)

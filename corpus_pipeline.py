"""From raw documents to packed training batches, stage by stage.

Each stage takes (spark, documents, folder) and returns a DataFrame; ``run`` writes it to the
shared folder and gives the next stage what was written.  All stages but the last keep the
columns of the documents and leave out the rows they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm import exact_duplicates, language, near_duplicates, quality, queries
from eventfold.llm.staging import stage

#: Below this probability a text's language counts as not identified.
LEAST_CERTAIN = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told from their text.

    The model learns from the labelled documents that are not held out.  Texts that are null,
    have no letter or fit several languages alike go.
    """
    model = language.learn_languages(docs.filter(~queries.held_out()), queries.vocabulary())
    found = docs.select(F.struct("*").alias("doc"), language.language_of(spark, "text", model).alias("found"))
    return found.filter((F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_CERTAIN)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that no quality rule rejects."""
    judged = quality.quality_verdicts(docs.select("text", F.struct("*").alias("doc")))
    return judged.filter("kept").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is identical but for white space.

    Documents are told apart by their id: rows without one go, and of rows under one id one stays.
    """
    found = exact_duplicates.exact_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(found.distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by similar five-word shingles."""
    found = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(found.distinct().hint("merge"), "doc_id", "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into batches for training."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", identified_language),
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

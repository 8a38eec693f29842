"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that
the stages consult besides the documents: ``labels`` and ``benchmark``. All but
the last return the documents they keep, with their columns unchanged. ``run``
writes each stage's result and reads it back for the next, so that a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import decontaminate, jobs, packing, quality, simhash, toxicity
from arrears.llm.text import stage, text_session


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; NULL and empty texts are among them."""
    text_session(spark)
    model = jobs.quality_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(quality.quality_score(model) >= jobs.GOOD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects."""
    text_session(spark)
    model = jobs.toxicity_model(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model) < jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    text_session(spark)
    return simhash.keep_first_of_each_group(docs, words_per_shingle=3, radius=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    text_session(spark)
    search = decontaminate.prepare_search(docs, jobs.table(spark, folder, "benchmark"))
    return docs.where(F.size(decontaminate.leaks(search)) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences; one row per piece, with its token ids."""
    text_session(spark)
    return packing.pack(docs, jobs.vocabulary(), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = jobs.table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name)
    return docs

"""Ready-to-run corpus jobs over a folder of Parquet tables.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings``, works on whole
tables, and returns ids with scores, positions or checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import decontaminate, embeddings, licences, packing, pages, quality, repeats, simhash, toxicity, wavelet
from arrears.llm.text import read_vocabulary, text_session
from arrears.llm.training import remainder
from arrears.session import fresh_folder

#: Score from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.7, 0.5
#: Folds of document ids, and the one whose labels are kept for measuring.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0

VOCABULARY = "word_bpe_49k.json"
VOCABULARY_SIZE = 49_408


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables, in a session set up for texts."""
    return text_session(spark).read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer file from ``folder``, or from the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.LineField:
    """Fit the quality model on the labels outside the held-out fold."""
    return quality.train_quality(docs, labels.where(remainder("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """Fit the toxicity grammar on the labels outside the held-out fold."""
    return toxicity.train_toxicity(docs, labels.where(remainder("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) of every document."""
    docs = table(spark, folder, "documents")
    model = quality_model(docs, table(spark, folder, "labels"))
    held_out = (remainder("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out")
    scored = docs.select("doc_id", held_out, quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) of every document."""
    docs = table(spark, folder, "documents")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    held_out = (remainder("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, item_id and similarity of every benchmark passage found in a document."""
    docs = table(spark, folder, "documents")
    search = decontaminate.prepare_search(docs, table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(decontaminate.leaks(search)).alias("leak")).select("doc_id", "leak.*")


def index_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices and return each document's place, read back from the files."""
    docs = table(spark, folder, "documents")
    path = fresh_folder(spark, "token-index")
    wavelet.write_tokens(docs, path, vocabulary(), 1, VOCABULARY_SIZE)
    return wavelet.read_documents(spark, path)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, fingerprint and component_id of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, radius=2)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed corpus, with a checksum in place of its token ids."""
    packed = packing.pack(table(spark, folder, "documents"), vocabulary(), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, main text and its length of every page."""
    return pages.extract_main_text(table(spark, folder, "pages"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"), threshold=0.9)


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, licence, similarity and number of notices of every document that carries a licence."""
    docs = table(spark, folder, "documents")
    return licences.scan(docs, licences.templates(spark))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, words, removed words and a checksum of what is left of every document without its repeated passages."""
    return repeats.repeat_report(table(spark, folder, "documents"), window=35)

"""The text operators applied to whole tables of a folder, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import documents, token_file
from shoplens.llm.exact_dedup import exact_duplicates
from shoplens.llm.language_id import identify, learn_language
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_dedup import near_duplicates
from shoplens.llm.piece_encoding import encode_pieces, encoding_digests
from shoplens.llm.prefix_forest import nearest
from shoplens.llm.quality import learn_quality, score_quality
from shoplens.llm.token_sequences import sequence_digests
from shoplens.llm.secrets import KINDS, RANDOM, find_secrets, labelled_strings, learn_characters, span_list
from shoplens.llm.toxicity import learn_toxicity, score_toxicity
from shoplens.llm.warc import archive_and_read


def fold(folds: int) -> Column:
    """A fixed fold per document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def known_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels without those of the held-out fold."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(fold(5) != 0)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, folder)
    found = identify(docs, learn_language(docs.where(fold(3) != 1)))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    docs = documents(spark, folder)
    found = score_toxicity(docs, learn_toxicity(docs, known_labels(spark, folder)))
    return found.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from four fifths of the labels."""
    docs = documents(spark, folder)
    found = score_quality(docs, learn_quality(docs, known_labels(spark, folder)))
    return found.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_duplicates(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(documents(spark, folder), width=2)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's SentencePiece ids and their decoded text."""
    return encoding_digests(encode_pieces(documents(spark, folder), token_file("piece_bpe_32k.model")))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the packed token files, with a checksum of its ids."""
    return sequence_digests(documents(spark, folder), token_file("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mix with at most two passes over any source takes, and in which order."""
    return mix_sources(documents(spark, folder)).select("doc_id", "source", "mix_pass", "mix_position")


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 20 == 0)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold about each page."""
    found = archive_and_read(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, found by pattern and by the randomness of their characters."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, learn_characters(labelled_strings(docs)))
    known = F.filter("secrets", lambda s: s.kind != KINDS.index(RANDOM))
    counts = [F.size(F.filter("secrets", lambda s: s.kind == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS) if name != RANDOM]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))

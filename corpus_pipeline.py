"""Prepares a corpus for training: good documents, each once, mixed by source and encoded.

``run(spark, folder)`` takes the documents and quality labels of a folder through
all stages. Each stage's result is written to the shared folder before the next
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import documents, materialize, token_file
from shoplens.llm.exact_dedup import drop_exact_duplicates
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_dedup import drop_near_duplicates
from shoplens.llm.piece_encoding import encode_pieces
from shoplens.llm.quality import keep_good, learn_quality
from shoplens.llm.queries import known_labels


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the learned preferences rank below the threshold."""
    return keep_good(docs, learn_quality(documents(spark, sf_dir), known_labels(spark, sf_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word passages."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice; every document stays at least once."""
    return mix_sources(docs).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs, token_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", balance_sources),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

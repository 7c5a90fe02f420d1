"""Jobs over the tables of a folder, each ``(spark, data_dir) -> DataFrame`` with the settings used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.balanced_shards import balanced_shards
from hireflow.llm.compression_toxicity import toxicity
from hireflow.llm.decontamination import contamination
from hireflow.llm.exact_index import exact_copies
from hireflow.llm.ngram_jaccard import similar_documents
from hireflow.llm.ngram_quality import quality_rules
from hireflow.llm.paragraph_dedup import repeated_paragraphs
from hireflow.llm.part_codes import code_digests
from hireflow.llm.random_indexing import quality
from hireflow.llm.storage import read
from hireflow.llm.surrogates import with_surrogates
from hireflow.llm.unigram_codec import with_pieces, with_text

VOCABULARY = "piece_bpe_32k.model"


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``hireflow.surrogate.key``.  Without one, surrogates cannot be linked to other runs."""
    return spark.conf.get("hireflow.surrogate.key", None) or secrets.token_hex(32)


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements."""
    return with_surrogates(read(spark, data_dir, "documents"), surrogate_key(spark)).select("doc_id", "text", "n_entities")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read(spark, data_dir, "documents"), size=4, percent=85).select("doc_id", "n_shingles", "component_id", "n_links")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_shards(read(spark, data_dir, "documents"), shards=16)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether they decode to exactly its text."""
    model_file = model_file or vocabulary_file()
    rows = with_text(with_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), model_file), model_file)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", exact.alias("exact"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_paragraphs(read(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("text_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have exactly equal texts, and the one of them that stays."""
    return exact_copies(read(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with the error that this makes."""
    return code_digests(read(spark, data_dir, "embeddings"))

"""From raw documents to token ids: stages that filter, clean and encode a corpus.

Each stage takes (spark, docs, data_dir) and gives the next one its documents.  ``run`` writes
every stage's result to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.decontamination import contamination
from hireflow.llm.jobs import surrogate_key, vocabulary_file
from hireflow.llm.ngram_jaccard import without_near_copies
from hireflow.llm.random_indexing import with_quality
from hireflow.llm.storage import read, stored, text_id
from hireflow.llm.surrogates import with_surrogates
from hireflow.llm.unigram_codec import with_pieces

LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = with_quality(docs, read(spark, data_dir, "labels"), "__quality")
    return scored.filter(F.col("__quality") >= LEAST_QUALITY).drop("__quality")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = contamination(docs, read(spark, data_dir, "benchmark")).filter("contaminated")
    found = stored(found.select(F.col("text_id").alias("__text")).distinct(), "contaminated")
    return docs.join(found, text_id(docs["text"]) == found["__text"], "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return with_surrogates(docs, surrogate_key(spark), "__entities").drop("__entities")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their piece ids in ``tokens``."""
    return with_pieces(docs, vocabulary_file())


STAGES = [
    ("quality", good_quality),
    ("near_copies", one_of_each),
    ("benchmark", uncontaminated),
    ("personal_data", without_personal_data),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

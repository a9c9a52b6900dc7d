"""Turns the table ``documents`` into packed training sequences.

Each stage gets the documents that the one before has kept and returns them in the same columns; the
last returns the packed pieces. ``run`` writes what each stage returns to the shared folder, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.llm.batches import load, stored
from coinweave.llm.decontamination import remove_contamination
from coinweave.llm.language_id import UNDETERMINED, identify_language, language_profiles
from coinweave.llm.near_duplicates import keep_one_of_each
from coinweave.llm.quality_rules import keep_good
from coinweave.llm.tokens import vocabulary_path
from coinweave.llm.vector_packing import packed_documents


def with_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that is recognised, which becomes their ``lang``."""
    found = identify_language(docs, language_profiles(docs, "text", "lang"))
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learned from ``labels`` for each language."""
    return keep_good(docs, load(spark, root, "labels", "doc_id", "quality"))


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of ``benchmark``; those that are mostly such passages go."""
    clean = remove_contamination(docs, load(spark, root, "benchmark", "item_id", "text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return packed_documents(docs, vocabulary_path())


STAGES = [
    ("language", with_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``root``."""
    docs = load(spark, root, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""From raw documents to token ids: five stages that clean a corpus for training.

Every stage gets the documents that the one before it kept, as a stored table. All but the last
return the columns that they got.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, near_copies, pieces, pii
from tessera.session import work_dir
from tessera.sources.tables import read_table


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have a language; those without any letter go.

    Where no document is labelled, one profile stands for all languages, so that texts with letters stay too.
    """
    profiles = language.learn_profiles(docs) or {"any": np.ones(language.DIMENSIONS)}
    found = language.identify_language(_with_row(docs), profiles, key="row")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; rows equal in id and text count as one."""
    stay = near_copies.near_copy_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("group"))).select(F.col("doc_id").alias("stays")).distinct()
    kept = _with_row(docs).join(stay, F.col("row.doc_id").eqNullSafe(F.col("stays")), "left_semi")
    return kept.select("row.*").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    found = decontaminate.mark_leaks(_with_row(docs), read_table(spark, sf_dir, "benchmark"), key="row")
    return found.where(F.size("leaks") == 0).select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; a null text becomes empty."""
    found = pii.personal_data(_with_row(docs), key="row")
    new = {"text": F.col("masked")} | ({"n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each one returns."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

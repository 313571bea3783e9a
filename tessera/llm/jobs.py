"""Corpus jobs over stored tables: each reads a data folder and returns one row per document, page or query.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, language_model, near_copies, near_vectors, neighbours, pieces, pii, repeats, token_codes, warc, whitening
from tessera.llm.common import remainder
from tessera.sources.tables import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data spans of every document."""
    return pii.span_digest(pii.personal_data(read_table(spark, data_dir, "documents")))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents, written to directly addressable files and described from them."""
    return token_codes.token_files(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"), end_id=2)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as web archives with revisit records for repeated content, described from the archives."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = language.identify_language(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeats.drop_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    found = decontaminate.mark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.edits", "leak.start", "leak.end")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model learned from six sevenths of them."""
    part = remainder("doc_id", 7)
    fold = F.when(part == 2, language_model.SCORE).when(part == 3, language_model.WEIGH).otherwise(language_model.LEARN)
    found = language_model.score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", fold.alias("fold")))
    return found.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the SentencePiece ids of every document, and whether they decode to its text."""
    found = pieces.encode_pieces(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "n_unlike", "round_trip")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels that are alike at a cosine of 0.98 or more."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, in steps of 1/1024 of its entries; one row for each component."""
    rows = read_table(spark, data_dir, "embeddings")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    return whitening.whiten(rows.where(whitening.finite("embedding")).select("vec_id", steps.alias("steps")), components=8, vector="steps")

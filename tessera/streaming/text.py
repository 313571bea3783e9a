"""Running word frequencies over corpus lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text
from tessera.session import work_dir
from tessera.sources.tables import stream_table
from tessera.streaming.updates import latest_per_key, start_update_stream

SCHEMA = "word STRING, count BIGINT"


def start_word_count_stream(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the running word count; state and progress live under ``out_dir``."""
    lines = stream_table(spark, data_dir, "corpus_lines", max_files_per_trigger)
    counts = text.word_count(lines)
    return start_update_stream(counts, f"{out_dir}/updates", ["word"], f"{out_dir}/checkpoint", available_now)


def word_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running counts as of the last completed micro-batch."""
    return latest_per_key(spark, f"{out_dir}/updates", ["word"], SCHEMA)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole corpus as a stream and return the running counts."""
    out = work_dir(spark, "word_count_stream")
    start_word_count_stream(spark, data_dir, out).awaitTermination()
    return word_count_result(spark, out)

"""Stored input tables.

Each input is a Parquet table named after what it holds (``readings``,
``corpus_lines``, ``page_dump``, ``rank_state``, ``train_rows``,
``validation_rows``, ``score_rows``) inside a data folder given by the caller.
Readers select only the columns a job needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "readings": (
        "station_id STRING, obs_date STRING, element STRING, value STRING, "
        "m_flag STRING, q_flag STRING, s_flag STRING, obs_time STRING, "
        "src_file STRING, line_no BIGINT, loaded_at TIMESTAMP_NTZ"
    ),
    "corpus_lines": "doc_name STRING, line_no BIGINT, line STRING",
    "page_dump": "dump_file STRING, line_no BIGINT, record STRING",
    "rank_state": "state_file STRING, line_no BIGINT, line STRING",
    "train_rows": "file_name STRING, line_no BIGINT, line STRING",
    "validation_rows": "file_name STRING, line_no BIGINT, line STRING",
    "score_rows": "file_name STRING, line_no BIGINT, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _single_path_glob(path: str) -> str:
    # A file stream source needs a directory or a glob; a one-character class
    # on the last letter matches exactly the given file or folder.
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the table ``name`` as an unbounded stream of arriving files.

    The schema is declared up front, as streaming file sources require.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_single_path_glob(table_path(data_dir, name)))

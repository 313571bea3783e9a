"""Raw text inputs: delimited lines read with ``spark.read.text``.

These readers cover the text forms of the inputs (a feed of CSV lines, a
corpus folder, a page dump with one ``name:xhtml`` record per line). Spark
decompresses ``.gz`` and ``.bz2`` files by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sources.tables import SCHEMAS, table_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text file or folder as ``(source, line)``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"), F.col("value").alias("line")
    )


def feed_fields(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut observation lines at every comma into the declared four fields.

    Fields are ``station,date,element,value``; any further fields are
    ignored and quotes are ordinary characters. A line with fewer than four
    fields keeps its station only. Fields stay text so that the typing rules
    of :mod:`tessera.operators.weather` decide what counts.
    """
    parts = F.split(F.col(line), ",", -1)
    whole = F.size(parts) >= 4
    return df.select(
        F.get(parts, 0).alias("station_id"),
        *[F.when(whole, F.get(parts, i)).alias(name) for i, name in enumerate(("obs_date", "element", "value"), 1)],
        *keep,
    )


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The observation lines of a text file or folder, cut by :func:`feed_fields`."""
    return feed_fields(read_lines(spark, path).withColumnRenamed("source", "src_file"), keep=("src_file",))


def read_page_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Page dump files with one ``name:xhtml`` record per line as ``(dump_file, record)``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("dump_file"), F.col("value").alias("record")
    )


def store_lines(spark: SparkSession, path: str, data_dir: str, name: str) -> DataFrame:
    """Store a text file or folder as the table ``name`` of ``data_dir``, so that every job can run on it.

    ``name`` is a table with a file, a line number and a line, such as
    ``page_dump`` or ``train_rows``. Line numbers rise in the order of each
    file but skip values: a line gets the byte where its split starts plus its
    place in the split, which needs no pass over a file as a whole. An existing table
    is an error.
    """
    file, line_no, line = (c.split()[0] for c in SCHEMAS[name].split(", "))
    raw = f"{work_dir(spark, 'store_lines')}/lines"
    spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    ).write.parquet(raw)
    lines = spark.read.parquet(raw)
    first = lines.groupBy("file", "start").agg(F.min("row").alias("first"))
    lines.join(first, ["file", "start"]).select(
        F.col("file").alias(file), (F.col("start") + F.col("row") - F.col("first")).alias(line_no), F.col("line").alias(line)
    ).write.parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))

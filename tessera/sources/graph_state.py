"""Ranking checkpoints in ``page->a,b,c->rank`` text form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import JAVA_DOUBLE, matches


def parse_graph_state(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``page``, ``outlinks``, ``rank`` and ``valid`` to checkpoint lines.

    A line is valid when splitting at ``->`` gives exactly three fields, the
    page is non-empty and the rank is a number in Java double syntax. A line
    cut off by a stopped job fails one of these tests. An empty middle field
    means no links.
    """
    parts = F.split(F.col(line), "->")
    mid = F.get(parts, 1)
    valid = (F.size(parts) == 3) & (F.get(parts, 0) != "") & matches(F.get(parts, 2), JAVA_DOUBLE)
    return df.select(
        "*",
        F.get(parts, 0).alias("page"),
        F.when(mid == "", F.array().cast("array<string>")).otherwise(F.split(mid, ",")).alias("outlinks"),
        F.when(valid, F.get(parts, 2).cast("double")).alias("rank"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def read_graph_state_text(spark, path: str) -> DataFrame:
    """Read checkpoint text files and parse them; invalid lines keep ``valid = false``."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("state_file"), F.col("value").alias("line")
    )
    return parse_graph_state(raw)

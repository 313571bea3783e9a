"""Text sinks.

Results are written with ``DataFrame.write.text`` so every task writes its
own part file; only writers whose output is one ordered file by definition
(a top-k ranking, two metric lines, predictions in input order) narrow to a
single task, and then only after the rows are already bounded or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "NULL"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str,
    key: str,
    partitions: int | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Write ``columns`` joined by ``sep``, NULL printed as ``NULL``.

    Rows are hashed by ``key`` into ``partitions`` files (the session default
    when None) and sorted by ``key`` within each file.
    """
    columns = list(columns or df.columns)
    parts = df.repartition(partitions, key) if partitions else df.repartition(key)
    line = F.concat_ws(sep, *[_text(F.col(c)) for c in columns]).alias("value")
    parts.sortWithinPartitions(key).select(line).write.mode("overwrite").text(path)


def graph_state_lines(df: DataFrame, rank: str = "rank") -> DataFrame:
    """Render ``(page, outlinks, rank)`` as ``page->a,b->rank`` lines.

    A name containing ``,`` or ``->`` cannot be written in this form, so the
    job stops with an error instead of writing a line that reads back wrong.
    """
    names = F.concat(F.array(F.col("page")), F.col("outlinks"))
    unsafe = F.exists(names, lambda n: n.contains(",") | n.contains("->"))
    line = F.concat(
        F.col("page"), F.lit("->"), F.array_join("outlinks", ","), F.lit("->"),
        F.col(rank).cast("string"),
    )
    return df.select(
        F.when(unsafe, F.raise_error(F.concat(F.lit("page name cannot be written: "), F.col("page"))))
        .otherwise(line)
        .alias("value")
    )


def write_graph_state(df: DataFrame, path: str, rank: str = "rank") -> None:
    """Write a ranking checkpoint as ``page->a,b->rank`` text lines."""
    graph_state_lines(df, rank).write.mode("overwrite").text(path)


def write_ranking(df: DataFrame, path: str, score: str, key: str, style: str = "pair") -> None:
    """Write a bounded ranking as one descending text file.

    ``style='pair'`` writes ``(rank,page)`` lines, ``style='tab'`` writes
    ``rank<TAB>page``. The input is a top-k result, so one task is enough.
    """
    s, k = F.col(score).cast("string"), F.col(key)
    if style == "pair":
        line = F.concat(F.lit("("), s, F.lit(","), k, F.lit(")"))
    elif style == "tab":
        line = F.concat(s, F.lit("\t"), k)
    else:
        raise ValueError("style must be 'pair' or 'tab'")
    ordered = df.coalesce(1).sortWithinPartitions(F.col(score).desc(), F.col(key).desc())
    ordered.select(line.alias("value")).write.mode("overwrite").text(path)


def write_metrics(metrics: DataFrame, path: str, name: str) -> None:
    """Write ``<name> Accuracy = a`` and ``<name> Area under ROC = b`` in one file."""
    lines = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("i"), F.concat(F.lit(f"{name} Accuracy = "), F.col("accuracy").cast("string")).alias("value")),
                F.struct(F.lit(1).alias("i"), F.concat(F.lit(f"{name} Area under ROC = "), F.col("area_under_roc").cast("string")).alias("value")),
            )
        ).alias("m")
    ).select("m.i", "m.value")
    lines.coalesce(1).sortWithinPartitions("i").select("value").write.mode("overwrite").text(path)


def write_predictions(df: DataFrame, path: str, order: Sequence[str], single_file: bool = False) -> None:
    """Write one integer class per line in ``order``.

    By default the rows are range-partitioned on ``order`` and written by
    many tasks; part files in name order hold the lines in order, so
    concatenating them gives one class per input line. ``single_file``
    funnels everything through one task and is meant for small outputs.
    """
    line = F.col("prediction").cast("int").cast("string").alias("value")
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = df.orderBy(*order)
    ordered.select(line).write.mode("overwrite").text(path)

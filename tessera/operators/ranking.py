"""Top-k reports.

``top_k`` plans as a ``TakeOrderedAndProject``: every partition keeps its own
k best rows and only those reach the final merge, so the work is one scan
and a k-row exchange whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 100, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``position``.

    ``order`` must make the order total (end it with a key column) so the
    result is deterministic. Numbering runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *[c for c in df.columns])


def top_k_distinct_scores(
    df: DataFrame, score: str, key: str, k: int = 100, position: str = "position"
) -> DataFrame:
    """One row per distinct ``score`` among the ``k`` largest, highest first.

    Each row carries the largest ``key`` among the rows with that exact
    score, so ties collapse to one row. Scores are combined map-side before
    the exchange.
    """
    per_score = df.groupBy(score).agg(F.max(key).alias(key))
    return top_k(per_score, [F.col(score).desc()], k, position).select(position, score, key)

"""Feature CSV lines: a fixed number of numeric fields, then a last field.

Labeled lines end in the class ``0`` or ``1``; scoring lines end in a
placeholder such as ``?`` that is never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import FEATURE_NUMBER

WIDTH = 13  # 12 features and the last field

REASON_BLANK = "blank"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"
REASON_BAD_LABEL = "bad_label"


def feature_reason(line: Column, labeled: bool, width: int = WIDTH) -> Column:
    """Why a line cannot become a feature row, or NULL; the first failing test wins."""
    fields = F.split(line, ",", -1)
    numbers = F.slice(fields, 1, width - 1)
    reason = (
        F.when(line == "", F.lit(REASON_BLANK))
        .when(F.size(fields) != width, F.lit(REASON_FIELD_COUNT))
        .when(~F.forall(numbers, lambda x: x.rlike(FEATURE_NUMBER)), F.lit(REASON_BAD_NUMBER))
    )
    if labeled:
        reason = reason.when(~F.get(fields, width - 1).isin("0", "1"), F.lit(REASON_BAD_LABEL))
    return reason


def parse_feature_lines(df: DataFrame, labeled: bool, width: int = WIDTH, line: str = "line") -> DataFrame:
    """Add ``reason``, ``features`` (ARRAY<DOUBLE>) and ``label`` (NULL unlabeled).

    Parsing and checks are JVM expressions; nothing leaves the scan stage.
    """
    fields = F.split(F.col(line), ",", -1)
    features = F.transform(F.slice(fields, 1, width - 1), lambda x: x.cast("double"))
    label = F.get(fields, width - 1).cast("double") if labeled else F.lit(None).cast("double")
    reason = feature_reason(F.col(line), labeled, width)
    return df.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), features).alias("features"),
        F.when(reason.isNull(), label).alias("label"),
    )

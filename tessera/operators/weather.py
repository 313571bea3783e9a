"""Weather observations: typing rules, station means and yearly series.

Observations arrive in long form, one reading per row: ``station_id``,
``obs_date`` (``yyyyMMdd`` text), ``element`` (``TMAX``, ``TMIN``, ...) and
``value`` (text). Element codes are matched exactly and case-sensitively;
readings are not rescaled. Every counted row weighs once, repeats included.

All aggregates are built-in and decomposable (sum, count), so Spark combines
them map-side before the shuffle: a station that holds a large share of the
feed reaches the exchange as one partial row per task, not as its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.exact import digit_groups
from tessera.functions.parse import is_decimal_text, yyyymmdd_date

TMIN = "TMIN"
TMAX = "TMAX"
MIN_MAX = (TMIN, TMAX)

REASON_SHORT = "short"
REASON_BAD_DATE = "bad_date"
REASON_BAD_VALUE = "bad_value"


def rejection_reason(readings: DataFrame) -> Column:
    """Why a feed line cannot be typed, or NULL for a good line.

    The first failing test wins: no element (a short line), then a date that
    is not a real ``yyyyMMdd`` day, then a value that is not a decimal number.
    Element spelling is not checked here.
    """
    return (
        F.when(F.col("element").isNull(), F.lit(REASON_SHORT))
        .when(yyyymmdd_date("obs_date").isNull(), F.lit(REASON_BAD_DATE))
        .when(~is_decimal_text("value"), F.lit(REASON_BAD_VALUE))
    )


def quarantine(readings: DataFrame) -> DataFrame:
    """Bad feed lines with their reason, one row per ``(src_file, line_no)``.

    Exact re-deliveries of a line collapse to one row; only bad rows take
    part in that de-duplication shuffle.
    """
    bad = readings.select(
        "src_file", "line_no", "station_id", rejection_reason(readings).alias("reason")
    ).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["src_file", "line_no"])


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined lines per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def typed_readings(readings: DataFrame) -> DataFrame:
    """Good lines with ``obs_date`` as DATE and ``value`` as DOUBLE.

    Station and element text are kept as given; repeats stay.
    """
    return readings.where(rejection_reason(readings).isNull()).select(
        "station_id",
        yyyymmdd_date("obs_date").alias("obs_date"),
        "element",
        F.col("value").cast("double").alias("value"),
        "src_file",
        "line_no",
        "loaded_at",
    )


def counted_readings(
    readings: DataFrame,
    elements: Sequence[str] = MIN_MAX,
    *,
    with_year: bool = False,
    on_error: str = "skip",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows that count for ``elements``: ``(station_id, element, value[, year], *keep)``.

    A row counts when its element equals one of ``elements`` exactly and its
    value is a decimal number; with ``with_year`` its date must also be a
    real ``yyyyMMdd`` day. ``on_error='fail'`` stops the job at the first
    line that cannot be read (no element, or a non-numeric value for a
    counted element) instead of skipping it; the check runs inside the scan,
    with no extra pass over the data.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    counts = F.col("element").isin(*elements) & is_decimal_text("value")
    if on_error == "fail":
        # One CASE predicate: the check cannot be split off and reordered
        # behind the element filter, so every line is tested.
        unreadable = F.col("element").isNull() | (
            F.col("element").isin(*elements) & ~is_decimal_text("value")
        )
        message = F.concat(
            F.lit("unparseable feed line: "),
            F.coalesce(F.col("station_id"), F.lit("")),
            F.lit(","),
            F.coalesce(F.col("obs_date"), F.lit("")),
        )
        counts = F.when(unreadable, F.raise_error(message).isNull()).otherwise(counts)
    df = readings.where(counts)
    cols = [F.col("station_id"), F.col("element"), F.col("value").cast("double").alias("value")]
    if with_year:
        df = df.withColumn("_day", yyyymmdd_date("obs_date")).where(F.col("_day").isNotNull())
        cols.append(F.year("_day").alias("year"))
    cols.extend(F.col(c) for c in keep)
    return df.select(*cols)


def station_mean(readings: DataFrame, element: str = TMAX, on_error: str = "skip") -> DataFrame:
    """Mean of one element per station: ``(station_id, mean_<element>)``.

    Stations without a counted reading of ``element`` are absent.
    """
    counted = counted_readings(readings, (element,), on_error=on_error)
    return counted.groupBy("station_id").agg(F.avg("value").alias(f"mean_{element.lower()}"))


def station_mean_count(readings: DataFrame, element: str = TMAX) -> DataFrame:
    """Mean and number of counted readings of ``element`` per station."""
    counted = counted_readings(readings, (element,))
    name = element.lower()
    return counted.groupBy("station_id").agg(
        F.avg("value").alias(f"mean_{name}"), F.count(F.lit(1)).alias(f"n_{name}")
    )


def _side_sum(element: str) -> Column:
    return F.sum(F.when(F.col("element") == element, F.col("value")).otherwise(F.lit(0.0)))


def _side_count(element: str) -> Column:
    return F.count(F.when(F.col("element") == element, F.lit(1)))


def partial_sums(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable sums and counts of TMIN and TMAX per ``keys``.

    An element without readings gets sum 0.0 and count 0. Summing the
    partials of any split of the input and dividing gives the same means
    as one pass over all of it.
    """
    return counted.groupBy(*keys).agg(
        _side_sum(TMIN).alias("sum_tmin"),
        _side_count(TMIN).alias("n_tmin"),
        _side_sum(TMAX).alias("sum_tmax"),
        _side_count(TMAX).alias("n_tmax"),
    )


def means_from_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sums per ``keys`` as Σsum / Σcount, NULL for a zero count.

    Never averages means: a key may appear in any number of partial rows.
    """
    merged = partials.groupBy(*keys).agg(
        F.sum("sum_tmin").alias("sum_tmin"),
        F.sum("n_tmin").alias("n_tmin"),
        F.sum("sum_tmax").alias("sum_tmax"),
        F.sum("n_tmax").alias("n_tmax"),
    )
    return merged.select(*keys, *_means(merged))


def _means(df: DataFrame) -> list[Column]:
    return [
        F.when(F.col("n_tmin") > 0, F.col("sum_tmin") / F.col("n_tmin")).alias("mean_tmin"),
        F.when(F.col("n_tmax") > 0, F.col("sum_tmax") / F.col("n_tmax")).alias("mean_tmax"),
    ]


def station_min_max_means(readings: DataFrame, on_error: str = "skip") -> DataFrame:
    """Mean TMIN and mean TMAX per station in one pass, NULL for a missing side."""
    counted = counted_readings(readings, MIN_MAX, on_error=on_error)
    return counted.groupBy("station_id").agg(
        F.avg(F.when(F.col("element") == TMIN, F.col("value"))).alias("mean_tmin"),
        F.avg(F.when(F.col("element") == TMAX, F.col("value"))).alias("mean_tmax"),
    )


def station_partial_sums(readings: DataFrame) -> DataFrame:
    """Per station and ingest file: sums and counts of TMIN and TMAX readings."""
    counted = counted_readings(readings, MIN_MAX, keep=("src_file",))
    return partial_sums(counted, ["station_id", "src_file"])


def yearly_partial_sums(readings: DataFrame) -> DataFrame:
    """Per station and calendar year: sums and counts of TMIN and TMAX readings."""
    counted = counted_readings(readings, MIN_MAX, with_year=True)
    return partial_sums(counted, ["station_id", "year"])


def station_year_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year; empty years are absent."""
    counted = counted_readings(readings, MIN_MAX, with_year=True)
    return counted.groupBy("station_id", "year").agg(
        F.avg(F.when(F.col("element") == TMIN, F.col("value"))).alias("mean_tmin"),
        F.avg(F.when(F.col("element") == TMAX, F.col("value"))).alias("mean_tmax"),
    )


def station_series(yearly: DataFrame) -> DataFrame:
    """One row per station with its years as an ascending array of structs.

    The list per station is bounded by the number of calendar years, so
    gathering it never holds a station's raw readings in one task.
    """
    entry = F.struct(
        F.col("year").cast("int").alias("year"),
        F.col("mean_tmin").alias("mean_tmin"),
        F.col("mean_tmax").alias("mean_tmax"),
    )
    return yearly.groupBy("station_id").agg(F.sort_array(F.collect_list(entry)).alias("series"))


def _two_decimals(groups: Column, count: Column) -> Column:
    """The sum given by :func:`digit_groups` over ``count``, rounded half away from zero to two decimals, as text.

    A negative mean that rounds to zero prints ``-0.00``. The few rows of yearly sums are divided as Python's
    integers, which have any length.
    """
    @F.pandas_udf("string")
    def text(places: pd.Series, digits: pd.Series, counts: pd.Series) -> pd.Series:
        shown = []
        for place, digit, n in zip(places, digits, counts):
            low = min(0, *place)
            total, unit = sum(int(d) * 10 ** (9 * int(p - low)) for p, d in zip(place, digit)), 10 ** (-9 * int(low))
            cents = (200 * abs(total) + n * unit) // (2 * n * unit)
            shown.append(f"{'-' * (total < 0)}{cents // 100}.{cents % 100:02d}")
        return pd.Series(shown)

    return text(groups["place"], groups["digits"], count)


def series_report(readings: DataFrame) -> DataFrame:
    """One text line per station: ``S1 [(1880,-50.00, 150.00), (1881,NULL, 30.00)]``.

    Years ascend, every year with data appears, and each mean is rounded
    half away from zero from its exact sum and count. Readings may have any
    number of digits: nine at a time are summed apart, read straight from the text.
    """
    named = readings.withColumn("_text", F.col("value"))
    counted = counted_readings(named, MIN_MAX, keep=("_text",), with_year=True)
    parts = counted.select("station_id", "year", "element", F.inline(digit_groups("_text")))
    sums = parts.groupBy("station_id", "year", "element", "place").agg(F.sum("digits").alias("digits"), F.count(F.lit(1)).alias("n"))
    # Every reading has digits at place 0.
    means = sums.groupBy("station_id", "year", "element").agg(
        F.collect_list(F.struct("place", "digits")).alias("groups"), F.max(F.when(F.col("place") == 0, F.col("n"))).alias("n"))
    means = means.select("station_id", "year", "element", _two_decimals(F.col("groups"), F.col("n")).alias("mean"))

    def side(element: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("element") == element, F.col("mean"))), F.lit("NULL"))

    yearly = means.groupBy("station_id", "year").agg(
        F.concat(F.lit("("), F.col("year").cast("string"), F.lit(","), side(TMIN), F.lit(", "), side(TMAX), F.lit(")")).alias("text"))
    per_station = yearly.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("year", "text"))).alias("years"))
    line = F.concat(F.col("station_id"), F.lit(" ["), F.array_join(F.transform("years", lambda y: y["text"]), ", "), F.lit("]"))
    return per_station.select("station_id", line.alias("line"))


def station_quantiles(
    readings: DataFrame,
    element: str = TMAX,
    percentages: Sequence[float] = (0.5, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of one element per station, plus the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot station is summarised map-side; rank error is at most n/accuracy.
    """
    counted = counted_readings(readings, (element,))
    name = element.lower()
    q = F.percentile_approx("value", list(percentages), accuracy)
    agg = counted.groupBy("station_id").agg(
        F.count(F.lit(1)).alias(f"n_{name}"), q.alias("_q")
    )
    cols = [F.col("_q")[i].alias(f"p{round(p * 100)}_{name}") for i, p in enumerate(percentages)]
    return agg.select("station_id", f"n_{name}", *cols)


def first_arrivals(rows: DataFrame) -> DataFrame:
    """``(day, first)``: when the first reading of each event day arrived, future-dated readings aside."""
    return rows.where(F.col("day") <= F.to_date("loaded_at")).groupBy("day").agg(F.min("loaded_at").alias("first"))


def mark_late(rows: DataFrame, arrivals: DataFrame | None = None, lateness_days: int = 30) -> DataFrame:
    """Flag rows that arrive too far behind the feed's event time.

    ``rows`` has ``day`` (event DATE) and ``loaded_at``. Rows whose day is
    after their arrival date are removed as future-dated. A row is ``late``
    when a reading of a day more than ``lateness_days`` after its own arrived
    strictly earlier. ``arrivals`` lists first arrivals by day, from these
    rows and from those that came before; it defaults to these rows' own.

    The rule needs one row per calendar day, which is broadcast; the feed
    itself is neither shuffled nor sorted for it.
    """
    days = (first_arrivals(rows) if arrivals is None else arrivals).groupBy("day").agg(F.min("first").alias("first"))
    later = Window.orderBy(F.unix_date("day")).rangeBetween(lateness_days + 1, Window.unboundedFollowing)
    passed = days.select("day", F.min("first").over(later).alias("_passed"))
    kept = rows.where(F.col("day") <= F.to_date("loaded_at")).join(F.broadcast(passed), "day")
    return kept.withColumn("late", F.coalesce(F.col("_passed") < F.col("loaded_at"), F.lit(False))).drop("_passed")


def late_aware_partials(marked: DataFrame) -> DataFrame:
    """Per station and year: sums and counts of kept TMIN/TMAX rows and dropped rows."""
    kept = ~F.col("late")
    return marked.groupBy("station_id", "year").agg(
        F.sum(F.when(kept & (F.col("element") == TMIN), F.col("value")).otherwise(F.lit(0.0))).alias("sum_tmin"),
        F.count(F.when(kept & (F.col("element") == TMIN), F.lit(1))).alias("n_tmin"),
        F.sum(F.when(kept & (F.col("element") == TMAX), F.col("value")).otherwise(F.lit(0.0))).alias("sum_tmax"),
        F.count(F.when(kept & (F.col("element") == TMAX), F.lit(1))).alias("n_tmax"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("n_dropped"),
    )


def late_aware_means(partials: DataFrame) -> DataFrame:
    """Merge late-aware partials: means of kept rows and total dropped rows."""
    merged = partials.groupBy("station_id", "year").agg(
        *[F.sum(c).alias(c) for c in ("sum_tmin", "n_tmin", "sum_tmax", "n_tmax", "n_dropped")]
    )
    return merged.where((F.col("n_tmin") + F.col("n_tmax")) > 0).select(
        "station_id", F.col("year").cast("int").alias("year"), *_means(merged),
        F.col("n_dropped").cast("bigint").alias("n_dropped"),
    )


def dated_counted_readings(readings: DataFrame) -> DataFrame:
    """TMIN/TMAX rows with a valid day: ``(station_id, element, value, year, day, loaded_at)``."""
    counted = counted_readings(readings, MIN_MAX, keep=("obs_date", "loaded_at"))
    return (
        counted.withColumn("day", yyyymmdd_date("obs_date"))
        .where(F.col("day").isNotNull())
        .select("station_id", "element", "value", F.year("day").alias("year"), "day", "loaded_at")
    )

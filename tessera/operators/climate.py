"""Climate figures derived from the feed: daily table, monthly anomalies and trends.

Stations and days are combined map-side by built-in aggregates, so a station
with a large share of the feed is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import is_decimal_text, yyyymmdd_date
from tessera.operators.weather import MIN_MAX, TMAX, counted_readings

DAILY_ELEMENTS = (TMAX, "TMIN", "PRCP")

# Limits computed from such values need at most 37 digits, so they stay exact.
_EXACT = "decimal(33,12)"
_LARGEST = "9" * 21


def daily_table(readings: DataFrame) -> DataFrame:
    """One row per station and day: ``(station_id, obs_date, tmax, tmin, prcp)``.

    Of each element only the latest delivery counts; when that one is not a
    number, the element is NULL and no older value comes back. Days without
    any number are absent. Delivering a row again changes nothing.
    """
    delivery = F.struct("loaded_at", "src_file", "line_no", "value")
    rows = readings.where(F.col("element").isin(*DAILY_ELEMENTS)).withColumn("_day", yyyymmdd_date("obs_date"))
    latest = rows.where(F.col("_day").isNotNull()).groupBy("station_id", F.col("_day").alias("obs_date")).agg(
        *[F.max(F.when(F.col("element") == e, delivery))["value"].alias(e.lower()) for e in DAILY_ELEMENTS]
    )
    names = [e.lower() for e in DAILY_ELEMENTS]
    values = latest.select(
        "station_id", "obs_date", *[F.when(is_decimal_text(n), F.col(n).cast("double")).alias(n) for n in names]
    )
    return values.dropna("all", subset=names)


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """How far each month's mean maximum lies from the station's mean for that calendar month.

    The normal weighs every day once. At most one row per year meets in a
    window, since the days are summed by month before.
    """
    months = daily.where(F.col("tmax").isNotNull()).groupBy(
        "station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_days"), F.sum("tmax").alias("_sum"))
    years = Window.partitionBy("station_id", "month")
    means = months.withColumn("mean_tmax", F.col("_sum") / F.col("n_days")).withColumn(
        "normal_tmax", F.sum("_sum").over(years) / F.sum("n_days").over(years)
    )
    return means.select(
        "station_id", "year", "month", "n_days", "mean_tmax", "normal_tmax",
        (F.col("mean_tmax") - F.col("normal_tmax")).alias("anomaly"),
    )


def temperature_trend(readings: DataFrame) -> DataFrame:
    """Least-squares trend per decade of each station's yearly mean maximum.

    Every year with data weighs once; the trend of a single year is NULL.
    """
    yearly = counted_readings(readings, (TMAX,), with_year=True).groupBy("station_id", "year").agg(
        F.avg("value").alias("mean")
    )
    slope = F.regr_slope("mean", F.col("year").cast("double"))
    return yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.when(F.count(F.lit(1)) > 1, slope * 10).alias("trend_per_decade"),
    )


def heat_waves(daily: DataFrame, limit: float = 300, min_days: int = 3) -> DataFrame:
    """Longest runs of at least ``min_days`` calendar days on which ``tmax`` reaches ``limit``.

    ``daily`` has one row per station and day; a missing or cooler day ends a run. The window holds at most the
    calendar days of one station.
    """
    hot = daily.where(F.col("tmax") >= limit)
    # In a run, the date and the place among the hot days grow together.
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("obs_date"))
    runs = hot.select("station_id", "obs_date", "tmax", F.date_sub("obs_date", place).alias("_run"))
    waves = runs.groupBy("station_id", "_run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("tmax").alias("max_tmax"),
    )
    return waves.where(F.col("n_days") >= min_days).drop("_run")


def _exact(value: Column) -> Column:
    largest = F.when(value.startswith("-"), F.lit("-" + _LARGEST)).otherwise(F.lit(_LARGEST))
    return F.coalesce(value.try_cast(_EXACT), largest.cast(_EXACT))


def mark_suspect(readings: DataFrame, spread: int = 3) -> DataFrame:
    """Counted readings with the limits of their station, element and calendar month, and whether they lie outside.

    The limits are ``spread`` times the distance of the quartiles below the first and above the third. Deliveries of
    the same line count once. Values are compared as decimals of up to 21 digits before and 12 after the point; larger ones
    count as the largest.

    Quartiles are read from the number of readings for each value, so the readings of a busy station never meet in one task.
    """
    group = ["station_id", "element", "month"]
    counted = counted_readings(
        readings.withColumn("_text", F.col("value")), MIN_MAX, with_year=True, keep=("src_file", "line_no", "obs_date", "_text"))
    day = yyyymmdd_date("obs_date")
    rows = counted.dropDuplicates(["src_file", "line_no"]).select(
        "src_file", "line_no", "station_id", day.alias("obs_date"), "element", "value",
        F.month(day).alias("month"), _exact(F.col("_text")).alias("_exact"))
    values = rows.groupBy(*group, "_exact").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    placed = values.withColumn("_last", F.sum("_n").over(whole.orderBy("_exact"))).withColumn("_all", F.sum("_n").over(whole))

    def quartile(k: int) -> Column:
        # The value at place ceil(k n / 4) is the first one whose last place times 4 reaches k n.
        return F.min(F.when(F.col("_last") * 4 >= F.col("_all") * k, F.col("_exact")))

    quartiles = placed.groupBy(*group).agg(quartile(1).alias("_q1"), quartile(3).alias("_q3"))
    reach = F.lit(spread).cast("decimal(1,0)") * (F.col("_q3") - F.col("_q1"))
    limits = quartiles.select(*group, (F.col("_q1") - reach).alias("_low"), (F.col("_q3") + reach).alias("_high"))
    return rows.join(limits, group).select(
        "src_file", "line_no", "station_id", "obs_date", "element", "value",
        F.col("_low").cast("double").alias("low"), F.col("_high").cast("double").alias("high"),
        ((F.col("_exact") < F.col("_low")) | (F.col("_exact") > F.col("_high"))).alias("suspect"))

"""Climate jobs over the ``readings`` table and over raw feed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import climate, weather
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.sources.text import feed_fields


# ---------------------------------------------------------------- daily table

def station_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide daily table under the shared folder and return it."""
    return run_station_daily_table(spark, data_dir, work_dir(spark, "station_daily_table"))


def run_station_daily_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one row per station and day to ``out_dir`` as Parquet, corrections applied."""
    climate.daily_table(read_table(spark, data_dir, "readings")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def station_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each month was than the station's mean for that calendar month."""
    return climate.monthly_anomalies(climate.daily_table(read_table(spark, data_dir, "readings")))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each station is warming: the linear trend of its yearly mean maximum."""
    return climate.temperature_trend(read_table(spark, data_dir, "readings"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three or more days in a row with a maximum of at least 30 °C, for every station."""
    return climate.heat_waves(climate.daily_table(read_table(spark, data_dir, "readings")))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set suspect readings aside under the shared folder and return them."""
    return run_suspect_readings(spark, data_dir, work_dir(spark, "suspect_readings"))


def run_suspect_readings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Divide the counted readings into ``<out_dir>/suspect=true`` and ``<out_dir>/suspect=false``; return the suspect ones.

    A reading is suspect when it lies far outside what its station reports in that calendar month.
    """
    marked = climate.mark_suspect(read_table(spark, data_dir, "readings"))
    marked.write.mode("overwrite").partitionBy("suspect").parquet(out_dir)
    return spark.read.schema(marked.schema).parquet(out_dir).where("suspect").drop("suspect")


_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"
_REAL_DAY = "regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL"

STATION_DAILY_TABLE_SQL = f"""
WITH latest AS (
  SELECT * FROM readings WHERE element IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date, element ORDER BY loaded_at DESC, src_file DESC, line_no DESC) = 1
)
SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date,
       max(CAST(value AS DOUBLE)) FILTER (WHERE element = 'TMAX') AS tmax,
       max(CAST(value AS DOUBLE)) FILTER (WHERE element = 'TMIN') AS tmin,
       max(CAST(value AS DOUBLE)) FILTER (WHERE element = 'PRCP') AS prcp
FROM latest
WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND {_REAL_DAY} AND regexp_full_match(value, {_NUMBER})
GROUP BY ALL
"""

STATION_MONTHLY_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, tmax
  FROM ({STATION_DAILY_TABLE_SQL}) WHERE tmax IS NOT NULL
),
m AS (SELECT station_id, year, month, CAST(count(*) AS BIGINT) AS n_days, avg(tmax) AS mean_tmax FROM d GROUP BY ALL),
n AS (SELECT station_id, month, avg(tmax) AS normal_tmax FROM d GROUP BY ALL)
SELECT station_id, year, month, n_days, mean_tmax, normal_tmax, mean_tmax - normal_tmax AS anomaly
FROM m JOIN n USING (station_id, month)
"""

STATION_TEMPERATURE_TREND_SQL = f"""
WITH y AS (
  SELECT station_id, CAST(year(try_strptime(obs_date, '%Y%m%d')) AS INTEGER) AS year, avg(CAST(value AS DOUBLE)) AS mean
  FROM readings
  WHERE element = 'TMAX' AND {_REAL_DAY} AND regexp_full_match(value, {_NUMBER})
  GROUP BY ALL
)
SELECT station_id, CAST(count(*) AS BIGINT) AS n_years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) > 1 THEN regr_slope(mean, year) * 10 END AS trend_per_decade
FROM y GROUP BY station_id
"""

HEAT_WAVES_SQL = f"""
WITH hot AS (
  SELECT station_id, obs_date, tmax,
         obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS run
  FROM ({STATION_DAILY_TABLE_SQL}) WHERE tmax >= 300
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS BIGINT) AS n_days, max(tmax) AS max_tmax
FROM hot GROUP BY station_id, run HAVING count(*) >= 3
"""

SUSPECT_READINGS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (src_file, line_no) src_file, line_no, station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date,
         element, CAST(value AS DECIMAL(30, 6)) AS v
  FROM readings
  WHERE element IN ('TMIN', 'TMAX') AND {_REAL_DAY} AND regexp_full_match(value, {_NUMBER})
),
q AS (
  SELECT station_id, element, month(obs_date) AS m, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.75) AS q3
  FROM r GROUP BY ALL
)
SELECT src_file, line_no, r.station_id, obs_date, r.element, CAST(v AS DOUBLE) AS value,
       CAST(q1 - 3 * (q3 - q1) AS DOUBLE) AS low, CAST(q3 + 3 * (q3 - q1) AS DOUBLE) AS high
FROM r JOIN q ON r.station_id = q.station_id AND r.element = q.element AND month(r.obs_date) = q.m
WHERE v < q1 - 3 * (q3 - q1) OR v > q3 + 3 * (q3 - q1)
"""


# ---------------------------------------------------------------- raw feed text

def feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed lines cut into their declared fields, with file and line number."""
    return feed_fields(read_table(spark, data_dir, "feed_lines"), keep=("src_file", "line_no"))


def feed_text_station_means(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """Mean minimum and maximum per station straight from raw feed lines."""
    return weather.station_min_max_means(feed_text(spark, data_dir), on_error=on_error)


def feed_text_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly report job under the shared folder and return its lines."""
    return run_feed_text_yearly_report(spark, data_dir, work_dir(spark, "feed_text_yearly_report"))[0]


def run_feed_text_yearly_report(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Yearly report per station from raw feed text, with unreadable lines set aside.

    Writes ``<out_dir>/table`` (Parquet), its lines as text in
    ``<out_dir>/report`` and bad lines with file, number and reason in
    ``<out_dir>/quarantine``. Returns the table and the bad lines per reason.
    """
    lines = feed_text(spark, data_dir)
    weather.series_report(lines).write.mode("overwrite").parquet(f"{out_dir}/table")
    report = spark.read.parquet(f"{out_dir}/table")
    report.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{out_dir}/report")
    weather.quarantine(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = weather.quarantine_counts(spark.read.parquet(f"{out_dir}/quarantine")).collect()
    return report, {r["reason"]: r["n_lines"] for r in counts}


FEED_TEXT_STATION_MEANS_SQL = f"""
WITH f AS (SELECT string_split(line, ',') AS p FROM feed_lines)
SELECT p[1] AS station_id,
       avg(CAST(p[4] AS DOUBLE)) FILTER (WHERE p[3] = 'TMIN') AS mean_tmin,
       avg(CAST(p[4] AS DOUBLE)) FILTER (WHERE p[3] = 'TMAX') AS mean_tmax
FROM f
WHERE len(p) >= 4 AND p[3] IN ('TMIN', 'TMAX') AND regexp_full_match(p[4], {_NUMBER})
GROUP BY p[1]
"""

"""Weather jobs over the ``readings`` feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ranking, weather
from tessera.operators.store import KeyedStore
from tessera.session import work_dir
from tessera.sinks.text import write_delimited
from tessera.sources.tables import read_table
from tessera.sources.text import read_feed_lines


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


# ---------------------------------------------------------------- typing

def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed lines: ``(src_file, line_no, station_id, reason)``."""
    return weather.quarantine(readings(spark, data_dir))


def readings_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed lines with DATE days and DOUBLE values; repeats kept."""
    return weather.typed_readings(readings(spark, data_dir))


def run_readings_typing(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the typed table and the quarantine table; return bad lines per reason.

    Writes ``<out_dir>/typed`` and ``<out_dir>/quarantine`` as Parquet.
    """
    feed = readings(spark, data_dir)
    weather.typed_readings(feed).write.mode("overwrite").parquet(f"{out_dir}/typed")
    weather.quarantine(feed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    stored = spark.read.parquet(f"{out_dir}/quarantine")
    return {r["reason"]: r["n_lines"] for r in weather.quarantine_counts(stored).collect()}


_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"
_VALID_DAY = (
    "regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL"
)

READING_VALIDATION_SQL = f"""
SELECT src_file, line_no, any_value(station_id) AS station_id, any_value(reason) AS reason
FROM (
  SELECT src_file, line_no, station_id,
    CASE WHEN element IS NULL THEN 'short'
         WHEN NOT coalesce({_VALID_DAY}, false) THEN 'bad_date'
         WHEN NOT coalesce(regexp_full_match(value, {_DECIMAL}), false) THEN 'bad_value'
    END AS reason
  FROM readings
) WHERE reason IS NOT NULL
GROUP BY src_file, line_no
"""

READINGS_TYPED_TABLE_SQL = f"""
SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
       CAST(value AS DOUBLE) AS value, src_file, line_no, loaded_at
FROM readings
WHERE element IS NOT NULL AND coalesce({_VALID_DAY}, false)
  AND coalesce(regexp_full_match(value, {_DECIMAL}), false)
"""


# ---------------------------------------------------------------- station means

def station_tmax_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMAX reading per station: ``(station_id, mean_tmax)``."""
    return weather.station_mean(readings(spark, data_dir), weather.TMAX)


def run_station_tmax_mean(
    spark: SparkSession, feed_path: str, out_dir: str, on_error: str = "fail", partitions: int | None = None
) -> None:
    """Read CSV feed lines from ``feed_path`` and write ``station_id,mean`` lines."""
    means = weather.station_mean(read_feed_lines(spark, feed_path), weather.TMAX, on_error=on_error)
    write_delimited(means, out_dir, ",", "station_id", partitions)


STATION_TMAX_MEAN_SQL = f"""
SELECT station_id, avg(CAST(value AS DOUBLE)) AS mean_tmax
FROM readings
WHERE element = 'TMAX' AND regexp_full_match(value, {_DECIMAL})
GROUP BY station_id
"""


def station_min_max_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass, NULL for a missing side."""
    return weather.station_min_max_means(readings(spark, data_dir))


def run_station_min_max_means(
    spark: SparkSession, feed_path: str, out_dir: str, partitions: int, on_error: str = "fail"
) -> None:
    """Read CSV feed lines and write ``station_id,mean_tmin,mean_tmax`` lines
    hashed by station into ``partitions`` files, sorted within each."""
    means = weather.station_min_max_means(read_feed_lines(spark, feed_path), on_error=on_error)
    write_delimited(means, out_dir, ",", "station_id", partitions)


STATION_MIN_MAX_MEANS_SQL = f"""
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN CAST(value AS DOUBLE) END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN CAST(value AS DOUBLE) END) AS mean_tmax
FROM readings
WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, {_DECIMAL})
GROUP BY station_id
"""


def station_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (station, ingest file) sums and counts of TMIN and TMAX."""
    return weather.station_partial_sums(readings(spark, data_dir))


STATION_PARTIAL_SUMS_SQL = f"""
SELECT station_id, src_file,
       CAST(coalesce(sum(CASE WHEN element = 'TMIN' THEN CAST(value AS DOUBLE) END), 0) AS DOUBLE) AS sum_tmin,
       CAST(count(CASE WHEN element = 'TMIN' THEN 1 END) AS BIGINT) AS n_tmin,
       CAST(coalesce(sum(CASE WHEN element = 'TMAX' THEN CAST(value AS DOUBLE) END), 0) AS DOUBLE) AS sum_tmax,
       CAST(count(CASE WHEN element = 'TMAX' THEN 1 END) AS BIGINT) AS n_tmax
FROM readings
WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, {_DECIMAL})
GROUP BY station_id, src_file
"""


# ---------------------------------------------------------------- yearly

def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return weather.station_year_means(readings(spark, data_dir))


_YEARLY_ROWS = f"""
SELECT station_id, element, CAST(value AS DOUBLE) AS value,
       CAST(year(try_strptime(obs_date, '%Y%m%d')) AS INTEGER) AS year
FROM readings
WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, {_DECIMAL})
  AND regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station_id, year,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM ({_YEARLY_ROWS})
GROUP BY station_id, year
"""


def merge_yearly_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means merged from per-year partial sums (Σsum / Σcount)."""
    partials = weather.yearly_partial_sums(readings(spark, data_dir))
    return weather.means_from_partials(partials, ["station_id"])


MERGE_YEARLY_PARTIALS_SQL = f"""
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM ({_YEARLY_ROWS})
GROUP BY station_id
"""


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with its yearly means as a year-ordered array."""
    return weather.station_series(weather.station_year_means(readings(spark, data_dir)))


def station_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per station, years ascending, means to two decimals."""
    return weather.series_report(readings(spark, data_dir))


def run_station_yearly_series(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the report lines as text, one per station."""
    station_yearly_series(spark, data_dir).select(F.col("line").alias("value")).write.mode(
        "overwrite"
    ).text(out_dir)


# Means are rounded half away from zero from exact integer hundredths:
# the sum is scaled to millionths, which is exact for the feed's readings.
_HUNDREDTHS = """
CASE WHEN {n} = 0 THEN 'NULL' ELSE
  (CASE WHEN {s} < 0 THEN '-' ELSE '' END) ||
  CAST((abs({s}) * 2 + {n} * 10000) // ({n} * 20000) // 100 AS VARCHAR) || '.' ||
  lpad(CAST((abs({s}) * 2 + {n} * 10000) // ({n} * 20000) % 100 AS VARCHAR), 2, '0')
END
"""

STATION_YEARLY_SERIES_SQL = f"""
WITH y AS (
  SELECT station_id, year,
    CAST(sum(CASE WHEN element = 'TMIN' THEN CAST(value_dec * 1000000 AS HUGEINT) ELSE 0 END) AS HUGEINT) AS s_min,
    CAST(count(CASE WHEN element = 'TMIN' THEN 1 END) AS HUGEINT) AS n_min,
    CAST(sum(CASE WHEN element = 'TMAX' THEN CAST(value_dec * 1000000 AS HUGEINT) ELSE 0 END) AS HUGEINT) AS s_max,
    CAST(count(CASE WHEN element = 'TMAX' THEN 1 END) AS HUGEINT) AS n_max
  FROM (SELECT *, CAST(value AS DECIMAL(24, 6)) AS value_dec FROM ({_YEARLY_ROWS.replace('CAST(value AS DOUBLE) AS value', 'value')}))
  GROUP BY station_id, year
)
SELECT station_id,
       station_id || ' [' || string_agg(
         '(' || CAST(year AS VARCHAR) || ',' || {_HUNDREDTHS.format(s='s_min', n='n_min')} || ', '
             || {_HUNDREDTHS.format(s='s_max', n='n_max')} || ')', ', ' ORDER BY year) || ']' AS line
FROM y
GROUP BY station_id
"""


# ---------------------------------------------------------------- reports

def hottest_stations_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` stations with the highest mean TMAX; ties go to the larger code."""
    means = weather.station_mean(readings(spark, data_dir), weather.TMAX)
    return ranking.top_k(means, [F.col("mean_tmax").desc(), F.col("station_id").desc()], k)


HOTTEST_STATIONS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_tmax DESC, station_id DESC) AS INTEGER) AS position,
       station_id, mean_tmax
FROM ({STATION_TMAX_MEAN_SQL})
ORDER BY mean_tmax DESC, station_id DESC
LIMIT 100
"""


def station_tmax_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of TMAX per station, exact count."""
    return weather.station_quantiles(readings(spark, data_dir), weather.TMAX, (0.5, 0.9))


# ---------------------------------------------------------------- stored tables

_SUMS = ("sum_tmin", "n_tmin", "sum_tmax", "n_tmax")
STATION_MEANS_SCHEMA = (
    "station_id STRING, sum_tmin DOUBLE, n_tmin BIGINT, sum_tmax DOUBLE, n_tmax BIGINT"
)


def _add_sums(df: DataFrame) -> DataFrame:
    return df.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in _SUMS])


def station_means_store(spark: SparkSession, path: str) -> KeyedStore:
    """Per-station sums and counts, absorbing one batch per ingest file."""
    return KeyedStore(spark, path, _add_sums, "src_file", ["station_id"])


def station_means_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every ingest file's partial sums into a stored per-station table.

    Files already merged are skipped, so a retry or restart changes nothing.
    """
    store = station_means_store(spark, work_dir(spark, "station_means_upsert"))
    store.merge(weather.station_partial_sums(readings(spark, data_dir)))
    stored = store.current(STATION_MEANS_SCHEMA)
    return stored.select(
        "station_id", *_SUMS,
        F.when(F.col("n_tmin") > 0, F.col("sum_tmin") / F.col("n_tmin")).alias("mean_tmin"),
        F.when(F.col("n_tmax") > 0, F.col("sum_tmax") / F.col("n_tmax")).alias("mean_tmax"),
    )


STATION_MEANS_UPSERT_SQL = f"""
SELECT station_id,
       CAST(coalesce(sum(CASE WHEN element = 'TMIN' THEN CAST(value AS DOUBLE) END), 0) AS DOUBLE) AS sum_tmin,
       CAST(count(CASE WHEN element = 'TMIN' THEN 1 END) AS BIGINT) AS n_tmin,
       CAST(coalesce(sum(CASE WHEN element = 'TMAX' THEN CAST(value AS DOUBLE) END), 0) AS DOUBLE) AS sum_tmax,
       CAST(count(CASE WHEN element = 'TMAX' THEN 1 END) AS BIGINT) AS n_tmax,
       avg(CASE WHEN element = 'TMIN' THEN CAST(value AS DOUBLE) END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN CAST(value AS DOUBLE) END) AS mean_tmax
FROM readings
WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, {_DECIMAL})
GROUP BY station_id
"""

_LATEST_KEY = ("station_id", "obs_date", "element")
LATEST_SCHEMA_COLUMNS = ("station_id", "obs_date", "element", "value", "loaded_at", "src_file", "line_no")
LATEST_SCHEMA = (
    "station_id STRING, obs_date STRING, element STRING, value STRING, "
    "loaded_at TIMESTAMP_NTZ, src_file STRING, line_no BIGINT"
)


def _keep_latest(df: DataFrame) -> DataFrame:
    # Struct order decides the winner: newest arrival, then file, then line.
    winner = F.max(F.struct("loaded_at", "src_file", "line_no", "value")).alias("w")
    return df.groupBy(*_LATEST_KEY).agg(winner).select(
        *_LATEST_KEY, "w.value", "w.loaded_at", "w.src_file", "w.line_no"
    )


def readings_latest_store(spark: SparkSession, path: str) -> KeyedStore:
    """Latest delivered value per (station, day, element), one batch per ingest file."""
    return KeyedStore(spark, path, _keep_latest, "_batch", _LATEST_KEY)


def latest_updates(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("element").isNotNull()).select(
        *_LATEST_KEY, "value", "loaded_at", "src_file", "line_no", F.col("src_file").alias("_batch")
    )


def readings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every ingest file into a keyed table; newer deliveries replace older."""
    store = readings_latest_store(spark, work_dir(spark, "readings_latest_upsert"))
    store.merge(latest_updates(readings(spark, data_dir)))
    return store.current(LATEST_SCHEMA).select(*LATEST_SCHEMA_COLUMNS)

READINGS_LATEST_UPSERT_SQL = """
SELECT station_id, obs_date, element, value, loaded_at, src_file, line_no
FROM readings
WHERE element IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY station_id, obs_date, element ORDER BY loaded_at DESC, src_file DESC, line_no DESC) = 1
"""

STATION_TMAX_MEAN_STREAM_SQL = f"""
SELECT station_id, avg(CAST(value AS DOUBLE)) AS mean_tmax, CAST(count(*) AS BIGINT) AS n_tmax
FROM readings
WHERE element = 'TMAX' AND regexp_full_match(value, {_DECIMAL})
GROUP BY station_id
"""

STATION_YEAR_MEANS_LATE_SQL = f"""
WITH c AS (
  SELECT station_id, element, CAST(value AS DOUBLE) AS v,
         CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS d, loaded_at
  FROM readings
  WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value, {_DECIMAL})
    AND regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
),
k AS (SELECT * FROM c WHERE d <= CAST(loaded_at AS DATE)),
t AS (SELECT loaded_at, max(d) AS md FROM k GROUP BY loaded_at),
p AS (SELECT loaded_at, max(md) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM t),
r AS (SELECT k.*, coalesce(k.d < p.m - INTERVAL 30 DAY, false) AS late FROM k JOIN p USING (loaded_at))
SELECT station_id, CAST(year(d) AS INTEGER) AS year,
       avg(v) FILTER (WHERE element = 'TMIN' AND NOT late) AS mean_tmin,
       avg(v) FILTER (WHERE element = 'TMAX' AND NOT late) AS mean_tmax,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_dropped
FROM r
GROUP BY station_id, year
HAVING count(*) FILTER (WHERE NOT late) > 0
"""


def read_station_means(spark: SparkSession, path: str) -> DataFrame:
    """Read ``station_id,mean_tmin,mean_tmax`` lines back; ``NULL`` becomes NULL."""
    parts = F.split(F.col("value"), ",")

    def number(i: int):
        field = F.get(parts, i)
        return F.when(field != "NULL", field.cast("double"))

    return spark.read.text(path).select(
        F.get(parts, 0).alias("station_id"), number(1).alias("mean_tmin"), number(2).alias("mean_tmax")
    )


def station_means_text_round_trip(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Write the per-station TMIN/TMAX means as text lines (NULL for a missing
    side) under the shared folder and read them back."""
    out = work_dir(spark, "station_means_text_round_trip")
    write_delimited(weather.station_min_max_means(readings(spark, data_dir)), out, ",", "station_id", partitions)
    return read_station_means(spark, out)

"""Streaming station statistics over the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weather
from tessera.session import read_stored, work_dir
from tessera.sources.tables import stream_table
from tessera.streaming.updates import latest_per_key, start_update_stream

TMAX_SCHEMA = "station_id STRING, mean_tmax DOUBLE, n_tmax BIGINT"


def start_station_tmax_stream(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Running TMAX sum and count per station in the state store, emitted as means."""
    feed = stream_table(spark, data_dir, "readings", max_files_per_trigger)
    counted = weather.counted_readings(feed, (weather.TMAX,))
    running = counted.groupBy("station_id").agg(
        F.sum("value").alias("sum_tmax"), F.count(F.lit(1)).alias("n_tmax")
    )
    return start_update_stream(running, f"{out_dir}/updates", ["station_id"], f"{out_dir}/checkpoint", available_now)


def station_tmax_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_per_key(
        spark, f"{out_dir}/updates", ["station_id"], "station_id STRING, sum_tmax DOUBLE, n_tmax BIGINT"
    )
    return latest.select(
        "station_id", (F.col("sum_tmax") / F.col("n_tmax")).alias("mean_tmax"), "n_tmax"
    )


def station_tmax_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed as a stream and return the running mean TMAX per station."""
    out = work_dir(spark, "station_tmax_mean_stream")
    start_station_tmax_stream(spark, data_dir, out).awaitTermination()
    return station_tmax_result(spark, out)


PARTIALS_SCHEMA = (
    "station_id STRING, year INT, sum_tmin DOUBLE, n_tmin BIGINT, sum_tmax DOUBLE, n_tmax BIGINT, "
    "n_dropped BIGINT, batch_id BIGINT"
)


def _late_batch(out_dir: str, lateness_days: int):
    """Process one micro-batch of the late-aware yearly means.

    ``arrivals`` keeps the first arrival of every event day, one small table
    per batch. This batch's arrivals and partial sums are written under its
    batch id with an overwrite, so a replayed batch replaces its first attempt.
    """

    def run(rows: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/arrivals"
        weather.first_arrivals(rows).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        seen = read_stored(rows.sparkSession, path, "day DATE, first TIMESTAMP_NTZ, batch_id BIGINT")
        marked = weather.mark_late(rows, seen.where(F.col("batch_id") <= batch_id), lateness_days)
        weather.late_aware_partials(marked).write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")

    return run


def start_year_means_late_stream(
    spark: SparkSession, data_dir: str, out_dir: str, lateness_days: int = 30,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Yearly means that drop readings more than ``lateness_days`` behind event time.

    Files are expected in arrival (``loaded_at``) order, as an ingest feed
    delivers them; within a batch the exact per-row rule is applied.
    """
    feed = weather.dated_counted_readings(stream_table(spark, data_dir, "readings", max_files_per_trigger))
    writer = (
        feed.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_late_batch(out_dir, lateness_days))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def year_means_late_result(spark: SparkSession, out_dir: str) -> DataFrame:
    partials = read_stored(spark, f"{out_dir}/partials", PARTIALS_SCHEMA).drop("batch_id")
    return weather.late_aware_means(partials)


def station_year_means_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed as a stream and return the late-aware yearly means."""
    out = work_dir(spark, "station_year_means_late")
    start_year_means_late_stream(spark, data_dir, out).awaitTermination()
    return year_means_late_result(spark, out)

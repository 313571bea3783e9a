"""Score feature lines arriving as a stream with a saved forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify
from tessera.plans.classify import saved_forest
from tessera.session import work_dir
from tessera.sources.features import parse_feature_lines
from tessera.sources.tables import stream_table


def start_forest_scoring_stream(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Append one prediction per accepted ``score_rows`` line to ``out_dir/predictions``.

    The file sink commits each micro-batch through its own log and the
    source offsets live in ``out_dir/checkpoint``, so a restart neither
    repeats nor skips a line.
    """
    model = classify.load_forest(model_dir)
    lines = parse_feature_lines(stream_table(spark, data_dir, "score_rows", max_files_per_trigger), labeled=False)
    rows = lines.where(F.col("reason").isNull()).select("file_name", "line_no", "features")
    scored = classify.forest_votes(model, rows).select("file_name", "line_no", "prediction")
    writer = (
        scored.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/predictions")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``score_rows`` as a stream with the saved forest."""
    out = work_dir(spark, "score_rows_stream")
    start_forest_scoring_stream(spark, data_dir, saved_forest(spark, data_dir), out).awaitTermination()
    return spark.read.parquet(f"{out}/predictions").select("file_name", "line_no", "prediction")

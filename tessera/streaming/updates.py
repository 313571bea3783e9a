"""An idempotent update log for streaming aggregates.

A stateful streaming aggregate in ``update`` mode emits, per micro-batch,
the keys whose running value changed. ``write_update_log`` stores each
micro-batch in a folder of its own with an overwrite, so a batch replayed
after a restart replaces its earlier attempt instead of adding to it.

Batches are grouped into spans. The last batch of a span also writes the
current table, from the table of the span before and the span's own
batches. ``latest_per_key`` therefore reads one table and at most one span of
batches, however long the stream has been running.

Running state lives in the query's checkpoint folder (offsets, commits and
the state store), so a stopped query resumes exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import complete_numbers, read_stored

SPAN = 20


def write_update_log(path: str, key: Sequence[str], span: int = SPAN) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs updates under ``path`` and keeps the table of the latest rows beside it."""
    path = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = batch_id // span
        batch.write.mode("overwrite").parquet(f"{path}/span={number}/batch_id={batch_id}")
        if (batch_id + 1) % span == 0:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
            table = _latest(batch.sparkSession, path, key, schema, before=number)
            table.write.mode("overwrite").parquet(f"{path}-tables/span={number}")

    return write


def _latest(spark: SparkSession, path: str, key: Sequence[str], schema: str, before: int | None = None) -> DataFrame:
    # The table of a span is complete before the next span begins, so only the span after it has news.
    tables = [n for n in complete_numbers(spark, f"{path}-tables", "span") if before is None or n < before]
    last = tables[-1] if tables else -1
    log = read_stored(spark, f"{path}/span={last + 1}", f"{schema}, batch_id BIGINT")
    if tables:
        table = spark.read.schema(schema).parquet(f"{path}-tables/span={last}")
        log = log.unionByName(table.withColumn("batch_id", F.lit(-1).cast("bigint")))
    values = [c for c in log.columns if c not in (*key, "batch_id")]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """The latest row per ``key`` of an update log, without the batch id."""
    return _latest(spark, path.rstrip("/"), key, schema)


def start_update_stream(
    aggregate: DataFrame,
    log_path: str,
    key: Sequence[str],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run an aggregate in update mode into an update log.

    ``available_now`` consumes everything present and stops; otherwise the
    query keeps running with ``processing_time`` triggers.
    """
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_update_log(log_path, key))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()

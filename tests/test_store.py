"""Stored tables that grow batch by batch: what a merge rewrites, and what reading costs after many batches."""

import os

from pyspark.sql import functions as F
from tessera.streaming.updates import latest_per_key, write_update_log


def files(folder):
    return {os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns
            for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def total(rows):
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def test_reading_an_update_log_costs_the_same_after_many_batches(spark, scratch):
    schema, folder = "word string, count long", f"{scratch}/log"
    write, expected, read = write_update_log(folder, ["word"], span=4), {}, []
    for batch in range(14):
        rows = {f"w{batch % 5}": batch, f"only{batch}": batch}
        write(spark.createDataFrame([*rows.items()], schema).coalesce(1), batch)
        if batch in (5, 7):
            write(spark.createDataFrame([*rows.items()], schema).coalesce(1), batch)  # a batch that is replayed after a restart
        expected |= rows
        found = latest_per_key(spark, folder, ["word"], schema)
        assert dict(found.collect()) == expected
        read.append(len({os.path.dirname(f) for f in found.inputFiles()}))
    assert max(read) <= 5 and read[-1] <= 3

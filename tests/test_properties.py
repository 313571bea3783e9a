"""Property checks with generated inputs (small examples, Spark per example)."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import weather

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Characters chosen to hit every tokenizer rule: the five delimiters, vertical
# tab and no-break space (not delimiters), case, punctuation, accents.
ALPHABET = [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "a", "A", "b", ",", "$", "é", "é"]
line_text = st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join)


reading = st.tuples(
    st.sampled_from(["S1", "S2", "S3"]),
    st.sampled_from(["TMIN", "TMAX", "tmax", "PRCP"]),
    st.sampled_from(["-5", "0", "11", "12.5", "x", ""]),
    st.sampled_from(["f1", "f2", "f3"]),
)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=25), st.sets(st.sampled_from(["f1", "f2", "f3"])))
def test_partials_merged_over_any_file_split_equal_one_pass(spark, rows, first_batch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(s, "19900101", e, v, f, i) for i, (s, e, v, f) in enumerate(rows)],
        "station_id STRING, obs_date STRING, element STRING, value STRING, src_file STRING, line_no BIGINT",
    )
    partials = weather.station_partial_sums(df)
    first = partials.where(F.col("src_file").isin(*first_batch)) if first_batch else partials.limit(0)
    rest = partials.join(first.select("src_file").distinct(), "src_file", "left_anti")
    merged = {r[0]: (r[1], r[2]) for r in weather.means_from_partials(first.unionByName(rest), ["station_id"]).collect()}
    direct = {r[0]: (r[1], r[2]) for r in weather.station_min_max_means(df).collect()}
    assert merged.keys() == direct.keys()
    for k, (lo, hi) in direct.items():
        assert merged[k][0] == pytest.approx(lo) if lo is not None else merged[k][0] is None
        assert merged[k][1] == pytest.approx(hi) if hi is not None else merged[k][1] is None

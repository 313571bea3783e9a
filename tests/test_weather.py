import pytest
from pyspark.sql import functions as F

from tessera.operators import weather
from tessera.plans import weather as plans
from tessera.streaming import weather as streams
from tests.oracle import assert_matches

SQL_BACKED = [
    "reading_validation", "readings_typed_table", "station_tmax_mean", "station_min_max_means",
    "station_partial_sums", "station_year_means", "merge_yearly_partials", "station_yearly_series",
    "hottest_stations_top_k", "station_means_upsert", "readings_latest_upsert",
]

FEED_SCHEMA = "station_id STRING, obs_date STRING, element STRING, value STRING, src_file STRING, line_no BIGINT"

# Observation rows made up for the test, in the layout of the feed; S4
# spells TMAX in lower case.
F1_ROWS = [
    ("S1", "18800101", "TMAX", "100"), ("S1", "18800102", "TMAX", "200"),
    ("S1", "18800101", "TMIN", "-50"), ("S1", "18800101", "PRCP", "7"),
    ("S1", "18810101", "TMAX", "30"), ("S1", "18810102", "TMIN", "10"),
    ("S2", "18800101", "TMAX", "10"), ("S2", "18800102", "TMAX", "12"),
    ("S3", "18810101", "TMIN", "5"), ("S3", "18800101", "TMIN", "-5"),
    ("S4", "18800101", "PRCP", "3"), ("S4", "18800101", "tmax", "9"),
]


def feed(spark, rows):
    full = [(*r, f"f{i % 2}", i + 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, FEED_SCHEMA)


@pytest.mark.parametrize("name", SQL_BACKED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    df = getattr(plans, name)(spark, data)
    assert_matches(df, data, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_stream_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    df = streams.station_year_means_late(spark, data)
    assert_matches(df, data, plans.STATION_YEAR_MEANS_LATE_SQL)


def test_station_means_on_fixture(spark):
    f = feed(spark, F1_ROWS)
    tmax = {r[0]: r[1] for r in weather.station_mean(f).collect()}
    assert tmax == {"S1": 110.0, "S2": 11.0}
    both = {r[0]: (r[1], r[2]) for r in weather.station_min_max_means(f).collect()}
    assert both == {"S1": (-20.0, 110.0), "S2": (None, 11.0), "S3": (0.0, None)}


def test_merge_of_yearly_partials_is_not_a_mean_of_means(spark):
    partials = weather.yearly_partial_sums(feed(spark, F1_ROWS))
    means = {r[0]: r[2] for r in weather.means_from_partials(partials, ["station_id"]).collect()}
    assert means["S1"] == 110.0


def test_series_report_on_fixture(spark):
    lines = {r[0]: r[1] for r in weather.series_report(feed(spark, F1_ROWS)).collect()}
    assert lines == {
        "S1": "S1 [(1880,-50.00, 150.00), (1881,10.00, 30.00)]",
        "S2": "S2 [(1880,NULL, 11.00)]",
        "S3": "S3 [(1880,-5.00, NULL), (1881,5.00, NULL)]",
    }


def test_series_rounds_half_away_from_zero(spark):
    rows = [
        ("A", "19900101", "TMAX", "0.125"),
        ("B", "19900101", "TMAX", "-0.005"),
        ("C", "19900101", "TMAX", "-0.004"),
        ("D", "19900101", "TMAX", "1.005"),
        ("E", "19900101", "TMAX", "1"), ("E", "19900102", "TMAX", "2"), ("E", "19900103", "TMAX", "2"),
    ]
    lines = {r[0]: r[1] for r in weather.series_report(feed(spark, rows)).collect()}
    assert lines["A"] == "A [(1990,NULL, 0.13)]"
    assert lines["B"] == "B [(1990,NULL, -0.01)]"
    assert lines["C"] == "C [(1990,NULL, -0.00)]"
    assert lines["D"] == "D [(1990,NULL, 1.01)]"
    assert lines["E"] == "E [(1990,NULL, 1.67)]"


def test_station_series_keeps_last_single_row_year(spark):
    rows = [("S", "19900101", "TMAX", "1"), ("S", "19900102", "TMAX", "3"), ("S", "19910101", "TMIN", "4")]
    series = weather.station_series(weather.station_year_means(feed(spark, rows))).collect()
    assert [(e.year, e.mean_tmin, e.mean_tmax) for e in series[0].series] == [(1990, None, 2.0), (1991, 4.0, None)]


def test_unparseable_line_fails_by_default_and_is_skipped_on_request(spark):
    bad = F1_ROWS + [("S5", "1880", None, None), ("S5", "18800101", "TMAX", "x")]
    good = sorted(weather.station_mean(feed(spark, F1_ROWS)).collect())
    assert sorted(weather.station_mean(feed(spark, bad), on_error="skip").collect()) == good
    with pytest.raises(Exception, match="unparseable"):
        weather.station_mean(feed(spark, bad), on_error="fail").collect()


def test_validation_reasons(spark):
    rows = [
        ("S", "1999", None, None), ("S", "19950230", "TMAX", "1"), ("S", "20O30511", "TMAX", "1"),
        ("S", "19990101", "TMAX", "12..5"), ("S", "19990101", "TMAX", ""), ("S", "19990101", "tmax", "-9999"),
    ]
    f = feed(spark, rows).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    reasons = [r["reason"] for r in weather.quarantine(f).orderBy("line_no").collect()]
    assert reasons == ["short", "bad_date", "bad_date", "bad_value", "bad_value"]
    assert weather.typed_readings(f).count() == 1


def test_partials_of_any_file_split_merge_to_station_means(spark, sf001):
    readings = plans.readings(spark, sf001)
    partials = weather.station_partial_sums(readings)
    merged = weather.means_from_partials(partials, ["station_id"])
    direct = {r[0]: (r[1], r[2]) for r in weather.station_min_max_means(readings).collect()}
    for r in merged.collect():
        assert r[1] == pytest.approx(direct[r[0]][0]) if r[1] is not None else direct[r[0]][0] is None
        assert r[2] == pytest.approx(direct[r[0]][1]) if r[2] is not None else direct[r[0]][1] is None


def test_quantiles_lie_within_rank_tolerance(spark, sf001):
    import math

    approx = plans.station_tmax_quantiles_approx(spark, sf001).collect()
    values = {}
    for r in weather.counted_readings(plans.readings(spark, sf001), ("TMAX",)).collect():
        values.setdefault(r.station_id, []).append(r.value)
    assert len(approx) == len(values)
    for r in approx:
        v = sorted(values[r.station_id])
        n = len(v)
        assert r.n_tmax == n
        for p, got in ((0.5, r.p50_tmax), (0.9, r.p90_tmax)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_station_store_is_idempotent_per_file(spark, scratch, tiny):
    readings = plans.readings(spark, tiny)
    store = plans.station_means_store(spark, f"{scratch}/store")
    partials = weather.station_partial_sums(readings)
    first_file = readings.agg(F.min("src_file")).first()[0]
    store.merge(partials.where(F.col("src_file") == first_file))
    store.merge(partials)
    version = store.merge(partials)
    stored = store.current().orderBy("station_id").collect()
    expected = (
        partials.groupBy("station_id")
        .agg(*[F.sum(c).alias(c) for c in ("sum_tmin", "n_tmin", "sum_tmax", "n_tmax")])
        .orderBy("station_id").collect()
    )
    n_files = readings.select("src_file").distinct().count()
    assert version == (2 if n_files > 1 else 1)
    assert [tuple(r) for r in stored] == [tuple(r) for r in expected]


def test_tmax_stream_resumes_without_double_counting(spark, scratch, tiny):
    out = f"{scratch}/stream"
    streams.start_station_tmax_stream(spark, tiny, out).awaitTermination()
    streams.start_station_tmax_stream(spark, tiny, out).awaitTermination()
    got = {r[0]: (r[1], r[2]) for r in streams.station_tmax_result(spark, out).collect()}
    want = {r[0]: (r[1], r[2]) for r in weather.station_mean_count(plans.readings(spark, tiny)).collect()}
    assert set(got) == set(want)
    for k, (mean, n) in got.items():
        assert n == want[k][1] and mean == pytest.approx(want[k][0])


def test_late_rows_rule_on_small_feed(spark):
    # Arrival times are made up for the test: the third row arrives after a
    # row 40 days newer and is dropped; the future-dated row is skipped.
    rows = [
        ("S", "19900301", "TMAX", "10", "f", 1, "1990-03-02 00:00:00"),
        ("S", "19900410", "TMAX", "20", "f", 2, "1990-04-11 00:00:00"),
        ("S", "19900302", "TMAX", "30", "f", 3, "1990-04-12 00:00:00"),
        ("S", "19900305", "TMIN", "5", "f", 4, "1990-04-12 00:00:00"),
        ("S", "19900501", "TMAX", "99", "f", 5, "1990-04-13 00:00:00"),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA + ", loaded_at STRING").withColumn(
        "loaded_at", F.to_timestamp_ntz("loaded_at")
    )
    marked = weather.mark_late(weather.dated_counted_readings(df))
    out = weather.late_aware_means(weather.late_aware_partials(marked)).collect()
    assert [(r.year, r.mean_tmin, r.mean_tmax, r.n_dropped) for r in out] == [(1990, None, 15.0, 2)]


def test_late_stream_carries_event_time_across_batches(spark, scratch, sf001):
    import os
    import time

    readings = plans.readings(spark, sf001)
    cut = readings.select(F.expr("percentile(unix_micros(cast(loaded_at as timestamp)), array(0.33, 0.66))")).first()[0]
    t = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    base = f"{scratch}/tables/readings.parquet"
    slices = [t < cut[0], (t >= cut[0]) & (t < cut[1]), t >= cut[1]]
    for cond in slices:
        readings.where(cond).coalesce(1).write.mode("append").parquet(base)
        time.sleep(1.1)
    assert len([f for f in os.listdir(base) if f.endswith(".parquet")]) == 3
    out = f"{scratch}/late"
    streams.start_year_means_late_stream(spark, f"{scratch}/tables", out, max_files_per_trigger=1).awaitTermination()
    got = streams.year_means_late_result(spark, out)
    assert spark.read.parquet(f"{out}/partials").select("batch_id").distinct().count() == 3
    assert_matches(got, sf001, plans.STATION_YEAR_MEANS_LATE_SQL)

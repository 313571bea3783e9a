import glob
from collections import defaultdict
from datetime import date, datetime

import pytest

from tessera.operators import climate, weather
from tessera.plans import climate as plans
from tessera.sources.text import feed_fields
from tests.oracle import assert_matches

SQL_BACKED = [
    "station_daily_table", "station_monthly_anomalies", "station_temperature_trend", "feed_text_station_means",
    "heat_waves", "suspect_readings",
]


@pytest.mark.parametrize("name", SQL_BACKED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert_matches(getattr(plans, name)(spark, data), data, getattr(plans, name.upper() + "_SQL"), rel=1e-7)


def deliveries(spark, rows):
    # Readings made up for the test: station, day, element, value and hour of arrival.
    full = [(s, d, e, v, "f", i, datetime(2020, 1, 1, hour)) for i, (s, d, e, v, hour) in enumerate(rows)]
    return spark.createDataFrame(
        full, "station_id STRING, obs_date STRING, element STRING, value STRING, "
        "src_file STRING, line_no BIGINT, loaded_at TIMESTAMP_NTZ")


def test_a_correction_replaces_and_an_unreadable_one_hides(spark):
    feed = deliveries(spark, [
        ("S", "20000101", "TMAX", "10", 1), ("S", "20000101", "TMAX", "12", 2),
        ("S", "20000101", "TMIN", "3", 1), ("S", "20000101", "TMIN", "M", 2),
        ("S", "20000102", "PRCP", "5", 1), ("S", "20000102", "PRCP", None, 2),
        ("S", "20000230", "TMAX", "9", 1), ("S", "20000103", "tmax", "9", 1),
    ])
    rows = [tuple(r) for r in climate.daily_table(feed.unionByName(feed)).collect()]
    assert rows == [("S", date(2000, 1, 1), 12.0, None, None)]


def test_anomalies_of_a_month_cancel_out(spark, tiny):
    total, size = defaultdict(float), defaultdict(float)
    for r in plans.station_monthly_anomalies(spark, tiny).collect():
        total[r.station_id, r.month] += r.n_days * r.anomaly
        size[r.station_id, r.month] += r.n_days * abs(r.mean_tmax) + 1
    assert total and all(abs(total[k]) <= 1e-9 * size[k] for k in total)


def test_trend_weighs_years_alike(spark):
    feed = deliveries(spark, [
        ("A", "20000101", "TMAX", "10", 1), ("A", "20000102", "TMAX", "20", 1),
        ("A", "20010101", "TMAX", "16", 1), ("A", "20030101", "TMAX", "18", 1), ("B", "20000101", "TMAX", "1", 1),
    ])
    rows = {r[0]: tuple(r)[1:] for r in climate.temperature_trend(feed).collect()}
    assert rows["A"] == (3, 2000, 2003, pytest.approx(10.0))
    assert rows["B"] == (1, 2000, 2000, None)


def test_feed_lines_are_cut_at_every_comma(spark):
    lines = ['S1,20000101,TMAX,5,,,"checked, ok"', "S1,20000101,TMAX,7,TMAX,999", "S1,2000", "", "S1,20000101,TMIN,x"]
    fields = feed_fields(spark.createDataFrame([(x,) for x in lines], "line STRING"))
    assert [tuple(r) for r in weather.station_min_max_means(fields).collect()] == [("S1", None, 6.0)]
    with pytest.raises(Exception, match="unparseable feed line"):
        weather.station_min_max_means(fields, on_error="fail").collect()


def test_yearly_report_sets_unreadable_lines_aside(spark, sf001, scratch):
    report, bad = plans.run_feed_text_yearly_report(spark, sf001, scratch)
    written = [x.rstrip("\n") for f in glob.glob(f"{scratch}/report/part-*") for x in open(f, encoding="utf-8")]
    assert sorted(written) == sorted(r.line for r in report.collect())
    feed = plans.feed_text(spark, sf001)
    assert feed.count() == sum(bad.values()) + feed.where(weather.rejection_reason(feed).isNull()).count()
    assert set(bad) == {"short", "bad_date", "bad_value"}


def test_heat_waves_end_at_cool_and_missing_days(spark):
    days = [("0130", 300), ("0131", 310), ("0201", 305), ("0202", 299), ("0203", 400), ("0204", 400), ("0206", 400)]
    feed = deliveries(spark, [("A", f"2000{d}", "TMAX", str(t), 1) for d, t in days])
    rows = [tuple(r) for r in climate.heat_waves(climate.daily_table(feed)).collect()]
    assert rows == [("A", date(2000, 1, 30), date(2000, 2, 1), 3, 310.0)]


def test_suspect_readings_are_divided_from_the_rest(spark, scratch):
    values = ["10", "11", "12", "13", "19", "19.0000001", "4", "-9999", "1" + "0" * 40]
    feed = deliveries(spark, [("A", f"200001{i + 1:02d}", "TMIN", v, 1) for i, v in enumerate(values)])
    feed.unionByName(feed).write.parquet(f"{scratch}/readings.parquet")
    bad = plans.run_suspect_readings(spark, scratch, f"{scratch}/out").collect()
    # Nine values: the third is 10, the seventh 19.
    assert {(r.value, r.low, r.high) for r in bad} == {(-9999.0, -17.0, 46.0), (1e40, -17.0, 46.0)}
    assert spark.read.parquet(f"{scratch}/out/suspect=false").count() == 7

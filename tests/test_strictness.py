"""Faults that must be reported, and text that must be read exactly. All inputs are made up for the tests."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.parse import is_decimal_text, yyyymmdd_date
from tessera.operators import classify, graph, links, weather

READINGS = "station_id string, obs_date string, element string, value string, loaded_at timestamp_ntz"


def test_numbers_and_days_end_with_the_text(spark):
    rows = spark.createDataFrame([("5", "20200101"), ("5\n", "20200101\n"), ("5\r", "20200101\r"), ("5\u0085", "20200101\u0085")], "n string, d string")
    assert [tuple(r) for r in rows.select(is_decimal_text("n"), yyyymmdd_date("d").isNotNull()).collect()] == [(True, True)] + [(False, False)] * 3


@pytest.mark.parametrize(("values", "shown"), [
    (["0.0049999999"], "0.00"), (["0.005"], "0.01"), (["-0.005"], "-0.01"), (["-0.0000004"], "-0.00"), (["-5", "5"], "0.00"),
    (["12345678901234567890"], "12345678901234567890.00"), (["1", "1", "0"], "0.67"), (["-1.25", "0.25"], "-0.50"),
])
def test_report_rounds_exact_means(spark, values, shown):
    rows = [("S", "20200101", "TMAX", v, None) for v in values]
    line = weather.series_report(spark.createDataFrame(rows, READINGS)).first()["line"]
    assert line == f"S [(2020,NULL, {shown})]"


def test_late_rows_do_not_depend_on_batches(spark):
    def at(day, hour=0):
        return datetime.datetime(2020, 6, day, hour)

    # The reading of 1 January arrives with that of 5 June, not after it.
    first = [("S", "20200605", "TMAX", "1", at(6)), ("S", "20200101", "TMAX", "2", at(6))]
    second = [("S", "20200102", "TMAX", "3", at(6)), ("S", "20200103", "TMAX", "4", at(6, 1)), ("S", "20200506", "TMAX", "5", at(7))]
    batches = [weather.dated_counted_readings(spark.createDataFrame(r, READINGS)) for r in (first, second)]
    together = weather.mark_late(batches[0].unionByName(batches[1]))
    seen = weather.first_arrivals(batches[0])
    apart = weather.mark_late(batches[0]).unionByName(weather.mark_late(batches[1], seen.unionByName(weather.first_arrivals(batches[1]))))
    late = [{r["value"] for r in marked.where("late").collect()} for marked in (together, apart)]
    assert late == [{4.0}, {4.0}]


def test_tolerant_reader_accepts_any_markup():
    page = '<div id="bodyContent"><a href="1"></a><![foo[x]]><a href="2"></a><![if !IE]><a href="3"></a></div>'
    assert links.lenient_links(page) == ["1", "2", "3"]
    rng, parts = random.Random(1), ["<!", "[", "]", ">", "<", "--", "a", "&", ";", "#", '"', "div", "=", "/", "?", "CDATA", "DOCTYPE", " ", "script"]
    for _ in range(5000):
        links.lenient_links("".join(rng.choices(parts, k=rng.randint(1, 25))))


def test_step_on_an_empty_graph(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    ranks = spark.createDataFrame([], "page string, out_degree bigint, rank double")
    assert graph.step(edges, ranks, 0).count() == 0


def test_solver_statistics_reach_the_driver_summed(spark, monkeypatch):
    rows = spark.createDataFrame([(1.0, [float(i), 1.0]) for i in range(40)], "s double, features array<double>")
    for parts in (1, 7):
        total = classify.partition_sums(rows.repartition(parts), lambda x, s: x.sum(axis=0), 2)
        assert total.tolist() == [780.0, 40.0]
    assert rows.agg(F.count("s")).first()[0] == 40

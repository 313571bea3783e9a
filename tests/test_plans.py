"""Physical plans: the properties that keep these jobs cheap at scale."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, ranking
from tessera.plans import links as link_plans
from tessera.plans import text as text_plans
from tessera.plans import weather as weather_plans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_word_count_combines_before_the_shuffle(spark, sf001):
    p = plan(text_plans.word_count(spark, sf001))
    assert "partial_count" in p
    assert "ReadSchema: struct<line:string>" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_station_means_push_the_element_filter_into_the_scan(spark, sf001):
    p = plan(weather_plans.station_min_max_means(spark, sf001))
    assert "partial_avg" in p
    assert "PushedFilters: [In(element" in p
    assert "ReadSchema: struct<station_id:string,element:string,value:string>" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_top_k_takes_ordered_rows_per_task(spark, sf001):
    counts = text_plans.word_count(spark, sf001)
    p = plan(counts.orderBy(F.col("count").desc(), F.col("word").desc()).limit(100))
    assert "TakeOrderedAndProject" in p
    p = plan(ranking.top_k(counts, [F.col("count").desc(), F.col("word").desc()], 100))
    assert "TakeOrderedAndProject" in p


def test_yearly_series_gathers_years_not_readings(spark, sf001):
    p = plan(weather_plans.station_series(spark, sf001))
    assert p.count("partial_avg") == 2
    assert "collect_list" in p


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pagerank_step_moves_neither_edges_nor_ranks(spark, sf001, no_broadcast):
    g = link_plans.page_graph(spark, sf001)
    vertices = graph.prepare_vertices(g.vertices)
    n = vertices.count()
    edges = graph.prepare_edges(g.edges, vertices)
    assert edges.rdd.getNumPartitions() > 1
    ranks = vertices.select("page", "out_degree", F.lit(1.0 / n).alias("rank"))
    with graph._static_plan(spark):
        p = plan(graph.step(edges, ranks, n))
    assert "SortMergeJoin" in p
    # One small row per vertex and part goes to the edges, combined sums come back.
    lines = p.splitlines()
    hashed = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(hashed) == 2
    assert "dst" in lines[hashed[0]] and "partial_sum" in lines[hashed[0] + 1]
    assert "part" in lines[hashed[1]] and "Generate explode" in "".join(lines[hashed[1] + 1:hashed[1] + 4])

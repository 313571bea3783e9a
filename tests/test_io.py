import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import links as link_plans
from tessera.plans import weather as weather_plans
from tessera.sinks.text import write_delimited, write_ranking
from tessera.sources.graph_state import parse_graph_state, read_graph_state_text


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def read_parts(folder):
    return [line.rstrip("\n") for p in sorted(glob.glob(f"{folder}/part-*")) for line in open(p)]


def test_feed_lines_with_extra_and_missing_fields(spark, scratch):
    write(f"{scratch}/feed", "a.csv", "S1,18800101,TMAX,100,,,E,\nS1,18800102,TMIN,-50\nS3,18810101,TMIN,5,x\nS2,18800101,TMAX,10\n")
    weather_plans.run_station_min_max_means(spark, f"{scratch}/feed", f"{scratch}/out", partitions=2)
    assert sorted(read_parts(f"{scratch}/out")) == ["S1,-50.0,100.0", "S2,NULL,10.0", "S3,5.0,NULL"]


def test_feed_lines_fail_on_unreadable_line_by_default(spark, scratch):
    write(f"{scratch}/feed", "a.csv", "S1,18800101,TMAX,100\nS5,1880\n")
    with pytest.raises(Exception, match="unparseable"):
        weather_plans.run_station_tmax_mean(spark, f"{scratch}/feed", f"{scratch}/out")
    weather_plans.run_station_tmax_mean(spark, f"{scratch}/feed", f"{scratch}/out2", on_error="skip")
    assert read_parts(f"{scratch}/out2") == ["S1,100.0"]


def test_delimited_output_is_hashed_and_sorted(spark, scratch):
    df = spark.createDataFrame([(f"k{i:03d}", i) for i in range(50)], "k STRING, v BIGINT")
    write_delimited(df, f"{scratch}/out", "\t", "k", partitions=4)
    parts = sorted(glob.glob(f"{scratch}/out/part-*"))
    assert 1 <= len(parts) <= 4
    keys = []
    for p in parts:
        ks = [line.split("\t")[0] for line in open(p)]
        assert ks == sorted(ks)
        keys += ks
    assert sorted(keys) == [f"k{i:03d}" for i in range(50)]


def test_ranking_styles(spark, scratch):
    df = spark.createDataFrame([("a", 0.4), ("b", 0.2), ("c", 0.2)], "page STRING, rank DOUBLE")
    write_ranking(df, f"{scratch}/pair", "rank", "page", "pair")
    write_ranking(df, f"{scratch}/tab", "rank", "page", "tab")
    assert read_parts(f"{scratch}/pair") == ["(0.4,a)", "(0.2,c)", "(0.2,b)"]
    assert read_parts(f"{scratch}/tab") == ["0.4\ta", "0.2\tc", "0.2\tb"]


def test_graph_build_writes_readable_state(spark, scratch, tiny):
    n_records = link_plans.run_link_graph_build(spark, tiny, f"{scratch}/state")
    state = read_graph_state_text(spark, f"{scratch}/state")
    built = {r.page: r.outlinks for r in link_plans.link_graph_build(spark, tiny).collect()}
    back = {r.page: r.outlinks for r in state.collect()}
    assert back == built
    assert n_records == link_plans.page_dump_validation(spark, tiny).where("accepted").count()
    assert all(r.rank == 0.0 for r in state.collect())


def test_leaky_job_writes_state_each_step_and_tab_ranking(spark, scratch, tiny):
    top = link_plans.run_page_rank_leaky_top100(spark, tiny, scratch).collect()
    steps = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/state/iter_*"))
    assert steps == [f"iter_{i:02d}" for i in range(11)]
    final = {r.page: r.rank for r in read_graph_state_text(spark, f"{scratch}/state/iter_10").collect()}
    ranks = {r.page: r.rank for r in link_plans.page_ranks_leaky_all(spark, tiny).collect()}
    assert final == pytest.approx(ranks, rel=1e-12)
    lines = read_parts(f"{scratch}/ranking")
    assert len(lines) == len(top)
    assert [line.split("\t")[1] for line in lines] == [r.page for r in top]


def test_resume_reports_rejected_lines(spark, scratch, sf001):
    from tessera.plans.checkpoint import run_pagerank_resume, state_lines

    lines = state_lines(spark, sf001)
    cut = lines.limit(1).select("state_file", F.lit(-1).cast("bigint").alias("line_no"), F.lit("A->B").alias("line"))
    known = lines.where(~F.col("valid")).count()
    top, rejected = run_pagerank_resume(parse_graph_state(lines.select(cut.columns).unionByName(cut)), scratch)
    assert rejected == known + 1 and len(top.collect()) == 100
    assert len(glob.glob(f"{scratch}/state/iter_*")) == 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_round_trips_match_reference_sql(spark, request, folder):
    from tessera.plans import text as text_plans
    from tests.oracle import assert_matches

    data = request.getfixturevalue(folder)
    assert_matches(text_plans.word_count_text_round_trip(spark, data), data, text_plans.WORD_COUNT_SQL)
    assert_matches(
        weather_plans.station_means_text_round_trip(spark, data), data, weather_plans.STATION_MIN_MAX_MEANS_SQL
    )

import pytest

from tessera.plans import checkpoint as plans
from tessera.sources.graph_state import parse_graph_state
from tests.oracle import assert_matches

QUERIES = ["graph_state_parse", "checkpoint_dangling_mass", "rank_contributions",
           "pagerank_step_from_checkpoint", "pagerank_resume"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert_matches(getattr(plans, name)(spark, data), data, getattr(plans, name.upper() + "_SQL"))


def test_cut_lines_are_rejected(spark):
    rows = [("A->B,C->0.5",), ("D->->1.0E-5",), ("E->A->4.",), ("F->A",), ("->A->0.1",), ("G->A->1.5E",)]
    parsed = parse_graph_state(spark.createDataFrame(rows, "line STRING")).collect()
    assert [r.valid for r in parsed] == [True, True, False, False, False, False]
    assert parsed[1].outlinks == [] and parsed[0].outlinks == ["B", "C"]


def test_resume_writes_checkpoints_and_ranking(spark, scratch, tiny):
    from tessera.sources.graph_state import read_graph_state_text

    top = plans.resume(plans.state_lines(spark, tiny), 3, out_dir=scratch).collect()
    state = read_graph_state_text(spark, f"{scratch}/state/iter_03")
    assert state.where("valid").count() == state.count() > 0
    import glob

    lines = [line.strip() for line in open(glob.glob(f"{scratch}/ranking/part-*")[0])]
    assert len(lines) == len(top)
    rank, page = lines[0][1:-1].rsplit(",", 1)
    assert page == top[0]["page"] and float(rank) == pytest.approx(top[0]["rank"], rel=1e-12)


def test_resume_goes_on_from_its_own_text_output(spark, scratch, tiny):
    from tessera.sources.graph_state import read_graph_state_text

    whole = plans.resume(plans.state_lines(spark, tiny), 5).collect()
    plans.run_pagerank_resume(plans.state_lines(spark, tiny), f"{scratch}/first", 2)
    stored = read_graph_state_text(spark, f"{scratch}/first/state/iter_02")
    top, rejected = plans.run_pagerank_resume(stored, f"{scratch}/second", 3)
    assert rejected == 0
    assert {r.page: r.rank for r in top.collect()} == pytest.approx({r.page: r.rank for r in whole}, rel=1e-9)


def test_rank_store_keeps_any_page_name_and_ignores_unfinished_steps(spark, scratch):
    from tessera.operators import graph
    from tessera.operators.rank_store import RankStore

    names = ["Paris,_Texas", "a->b", "line\nbreak", " ", "Zürich"]
    links = [(a, b) for i, a in enumerate(names) for b in names[i:]] + [(names[0], names[1])]
    edges = spark.createDataFrame(links, "src STRING, dst STRING")
    vertices = graph.vertex_degrees(spark.createDataFrame([(n,) for n in names], "page STRING"), edges)
    store = RankStore(spark, scratch + "/run")
    with pytest.raises(ValueError, match="no complete ranks"):
        store.last_step()
    store.start(vertices, edges)
    store.run(3)
    # A step without its completion mark, as a stopped job leaves it.
    store.ranks(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/run/ranks/step=4")
    assert RankStore(spark, scratch + "/run").last_step() == 3
    got = {r.page: r.rank for r in RankStore(spark, scratch + "/run").run(10).collect()}
    want = {r.page: r.rank for r in graph.pagerank(vertices, edges).collect()}
    assert set(got) == set(names) and got == pytest.approx(want, rel=1e-12)

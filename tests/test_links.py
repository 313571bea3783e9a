import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, links
from tessera.plans import links as plans

# A small page dump made up for the test: B is well-formed only after its
# spaced ampersand is escaped, X has an unclosed <br>, User~Z has a
# forbidden name, Q uses an entity its unread DTD would define.
PAGES = [
    'A:<html><a href="./E.html"/><div id="bodyContent"><div><a href="../x/B.html"/></div><a href="./B.html"/><a href="./%43.html"/></div><a href="./D.html"/></html>',
    'B:<html><DIV id="BODYCONTENT">R & D<A href="./C.html"/><a href="./X.html"/><a name="top"/></DIV></html>',
    'C:<html><div id="bodyContent"><a href="./A.html"/><a href="./C.html"/><a href="http://example.com/Y.html"/><a href="./User%7EZ.html"/><a href="./A.html#s"/></div></html>',
    "D:<html><p>no container</p></html>",
    'E:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    'User~Z:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    'X:<html><div id="bodyContent"><a href="./A.html"/><br></div></html>',
    "no colon here",
    ':<html/>',
    'Q:<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" "x.dtd"><html><div id="bodyContent">a&nbsp;b<a href="./A.html"/></div></html>',
    'R:<html><div ID="BODYCONTENT"><a href="./A.html"/></div></html>',
]


@pytest.fixture(scope="module")
def parsed(spark):
    dump = spark.createDataFrame(
        [("dump.txt", i + 1, r) for i, r in enumerate(PAGES)], "dump_file STRING, line_no BIGINT, record STRING"
    )
    return links.parse_pages(dump, lenient=True).cache()


def test_validation_reasons(parsed):
    got = {r.line_no: (r.page, r.accepted, r.reason) for r in parsed.collect()}
    assert got[1] == ("A", True, None)
    assert got[2] == ("B", True, None)
    assert got[6] == ("User~Z", False, "bad_name")
    assert got[7] == ("X", False, "not_xml")
    assert got[8] == (None, False, "no_colon")
    assert got[9] == ("", False, "bad_name")
    assert got[10] == ("Q", True, None)
    assert got[11] == ("R", True, None)


def test_container_links_in_document_order(parsed):
    rows = links.container_links(parsed).orderBy("line_no", "position").collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r.page, []).append(r.href)
    assert by_page["A"] == ["../x/B.html", "./B.html", "./%43.html"]
    assert by_page["B"] == ["./C.html", "./X.html"]
    assert by_page["Q"] == ["./A.html"]
    assert "R" not in by_page and "D" not in by_page


def test_lenient_links_for_non_xml_pages(parsed):
    rows = links.lenient_container_links(parsed).collect()
    assert [(r.page, r.position, r.href) for r in rows] == [("X", 1, "./A.html")]


def test_edges_from_fixture_pages(parsed):
    edges = sorted(tuple(r) for r in links.link_edges(links.container_links(parsed)).collect())
    assert edges == sorted([
        ("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("B", "X"), ("C", "A"), ("C", "C"),
        ("E", "A"), ("Q", "A"),
    ])


def test_link_targets(spark):
    hrefs = ["./Km%C2%B2.html", "./100%_x.html", "./a+b.html", "./Paris,_Texas.html",
             "./User%7EZ.html", "http://x/Y.html", "./A.html#s", "./a/.html", "A.html", "./B.HTML"]
    df = spark.createDataFrame([(h,) for h in hrefs], "href STRING")
    got = [r[0] for r in df.select(links.link_target(F.col("href"))).collect()]
    assert got == ["Km²", "100%_x", "a b", "Paris,_Texas", None, None, None, None, None, None]


def fixture_graph(spark, split_a=False):
    adj = {"A": ["B", "B", "C"], "B": ["C", "X"], "C": ["A", "C"], "D": [], "E": ["A"]}
    records = [(p,) for p in adj]
    edges = [(s, d) for s, ds in adj.items() for d in ds]
    if split_a:
        records.append(("A",))
        edges = [e for e in edges if e[0] != "A"] + [("A", "B"), ("A", "B"), ("A", "C")]
    recs = spark.createDataFrame(records, "page STRING")
    e = spark.createDataFrame(edges, "src STRING, dst STRING")
    return recs, e, graph.vertex_degrees(recs.distinct() if split_a else recs, e)


EXPECTED_G9_1 = {"A": 0.284722222, "B": 0.166666667, "C": 0.261111111, "D": 0.072222222, "E": 0.072222222, "X": 0.143055556}
EXPECTED_G9_10 = {"A": 0.239474364, "B": 0.186228528, "C": 0.343543775, "D": 0.050529476, "E": 0.050529476, "X": 0.129694381}
EXPECTED_G10_1 = {"A": 0.285, "B": 0.143333333, "C": 0.256666667, "D": 0.03, "E": 0.03, "X": 0.115}
EXPECTED_G10_10 = {"A": 0.125622620, "B": 0.097443572, "C": 0.182714070, "D": 0.025, "E": 0.025, "X": 0.067119664}


@pytest.mark.parametrize("steps,expected", [(1, EXPECTED_G9_1), (10, EXPECTED_G9_10)])
def test_pagerank_on_fixture_graph(spark, steps, expected):
    _, e, v = fixture_graph(spark)
    got = {r.page: r.rank for r in graph.pagerank(v, e, iterations=steps).collect()}
    assert got == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("steps,expected", [(1, EXPECTED_G10_1), (10, EXPECTED_G10_10)])
def test_leaky_pagerank_on_fixture_graph(spark, steps, expected):
    recs, e, v = fixture_graph(spark)
    got = {r.page: r.rank for r in graph.pagerank_leaky(v, e, recs.count(), iterations=steps).collect()}
    assert got == pytest.approx(expected, abs=1e-9)


def test_splitting_a_page_into_two_records_changes_nothing(spark):
    _, e, v = fixture_graph(spark, split_a=True)
    got = {r.page: r.rank for r in graph.pagerank(v, e, iterations=10).collect()}
    assert got == pytest.approx(EXPECTED_G9_10, abs=1e-9)


def test_cycle_without_dangling_vertices(spark):
    e = spark.createDataFrame([("A", "B"), ("B", "A")], "src STRING, dst STRING")
    v = graph.vertex_degrees(spark.createDataFrame([("A",), ("B",)], "page STRING"), e)
    got = {r.page: r.rank for r in graph.pagerank(v, e).collect()}
    assert got == pytest.approx({"A": 0.5, "B": 0.5})


def test_empty_graph_gives_no_rows(spark):
    e = spark.createDataFrame([], "src STRING, dst STRING")
    v = graph.vertex_degrees(spark.createDataFrame([], "page STRING"), e)
    assert graph.pagerank(v, e).count() == 0


def brute_force_ranks(vertices, edges, steps=None):
    names = sorted(vertices)
    index = {p: i for i, p in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(steps or 2000):
        inflow = np.zeros(n)
        for s, d in edges:
            inflow[index[d]] += r[index[s]] / out[index[s]]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (dangling / n + inflow)
    return dict(zip(names, r))


@pytest.fixture(scope="module")
def sf001_graph(spark, sf001):
    g = plans.page_graph(spark, sf001)
    edges = [tuple(r) for r in g.edges.collect()]
    vertices = [r.page for r in g.vertices.collect()]
    return vertices, edges


def test_ranks_match_brute_force(spark, sf001, sf001_graph):
    vertices, edges = sf001_graph
    want = brute_force_ranks(vertices, edges, steps=10)
    got = {r.page: r.rank for r in plans.page_ranks_all(spark, sf001).collect()}
    assert got == pytest.approx(want, rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_converged_ranks_match_fixed_point(spark, sf001, sf001_graph):
    vertices, edges = sf001_graph
    want = brute_force_ranks(vertices, edges)
    rows = plans.pagerank_converged(spark, sf001).collect()
    assert {r.page: r.rank for r in rows} == pytest.approx(want, rel=1e-6)
    assert rows[0].iterations >= 1


def test_settled_pages_stop_sending(spark):
    # A chain that ends in a loop of two pages, a page without links, and a page that links to itself and twice to the chain.
    edges = [*((f"c{i}", f"c{i + 1}") for i in range(6)), ("c6", "c5"), ("hub", "hub"), ("hub", "c0"), ("hub", "c0"), ("c2", "end")]
    names = sorted({p for e in edges for p in e} | {"alone"})
    e = spark.createDataFrame(edges, "src string, dst string")
    vertices = graph.vertex_degrees(spark.createDataFrame([(p,) for p in names], "page string"), e)
    sent = []
    ranks, steps = graph.pagerank_converged(vertices, e, tolerance=1e-3, on_step=lambda i, n: sent.append(n))
    assert {r.page: r.rank for r in ranks.collect()} == pytest.approx(brute_force_ranks(names, edges), rel=1e-2)
    assert len(sent) == steps and sent[0] == 8 and sent[-1] <= 2 and sent == sorted(sent, reverse=True)
    nothing, steps = graph.pagerank_converged(vertices.limit(0), e.limit(0))
    assert nothing.isEmpty() and steps == 0


def test_counts_and_top_lists_agree_with_graph(spark, sf001, sf001_graph):
    vertices, edges = sf001_graph
    counts = plans.graph_counts(spark, sf001).first()
    assert counts.n_vertices == len(vertices) and counts.n_edges == len(edges)
    in_links = {v: 0 for v in vertices}
    for _, d in edges:
        in_links[d] += 1
    top = plans.in_link_top_k(spark, sf001).collect()
    want = sorted(in_links.items(), key=lambda kv: (kv[1], kv[0].encode()), reverse=True)[:100]
    assert [(r.page, r.in_links) for r in top] == want
    assert [r.position for r in top] == list(range(1, len(top) + 1))


def test_leaky_top_distinct_ranks(spark, sf001):
    ranks = plans.page_ranks_leaky_all(spark, sf001).collect()
    best = {}
    for r in ranks:
        best[r.rank] = max(best.get(r.rank, r.page), r.page, key=lambda s: s.encode())
    want = sorted(best.items(), reverse=True)[:100]
    got = plans.page_rank_leaky_top100(spark, sf001).collect()
    assert [(r.rank, r.page) for r in got] == want


def test_graph_state_refuses_unwritable_names(spark, scratch):
    from tessera.sinks.text import write_graph_state

    df = spark.createDataFrame([("Paris,_Texas", ["A"], 0.0)], "page STRING, outlinks ARRAY<STRING>, rank DOUBLE")
    with pytest.raises(Exception, match="cannot be written"):
        write_graph_state(df, f"{scratch}/state")


def test_lenient_links_cover_only_non_xml_pages(spark, sf001):
    lenient = plans.container_links_lenient(spark, sf001)
    validation = plans.page_dump_validation(spark, sf001)
    reasons = {(r.dump_file, r.line_no): r.reason for r in validation.collect()}
    rows = lenient.collect()
    assert rows
    by_record = {}
    for r in rows:
        assert reasons[(r.dump_file, r.line_no)] == "not_xml"
        by_record.setdefault((r.dump_file, r.line_no), []).append(r.position)
    for positions in by_record.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_lenient_reading_agrees_with_strict_reading_on_xml_pages():
    # Well-formed pages made up for the test: both readers see the same links.
    pages = [
        '<html><div id="bodyContent"><div><a href="./B.html"/></div><a href="./C.html">c</a></div><a href="./D.html"/></html>',
        '<html><div id="bodyContent"><p>R &amp; D</p><a name="x"/><a href="./%43.html"/></div></html>',
    ]
    for page in pages:
        assert links.lenient_links(page) == links.strict_links(page)


def test_ranking_matches_brute_force_row_by_row(spark, sf001, sf001_graph):
    want = brute_force_ranks(*sf001_graph, steps=10)
    rows = plans.page_rank_top100(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, 101))
    assert [r.rank for r in rows] == pytest.approx(sorted(want.values(), reverse=True)[:100], rel=1e-9)
    assert {r.page: r.rank for r in rows} == pytest.approx({r.page: want[r.page] for r in rows}, rel=1e-9)
    for a, b in zip(rows, rows[1:]):
        assert a.rank > b.rank or (a.rank == b.rank and a.page.encode() > b.page.encode())


def test_a_page_that_links_everywhere_is_spread_over_tasks(spark):
    links = [("hub", f"p{i}") for i in range(5000)] + [(f"p{i}", "hub") for i in range(50)]
    e = spark.createDataFrame(links, "src STRING, dst STRING")
    v = graph.prepare_vertices(graph.vertex_degrees(e.select(F.col("src").alias("page")).distinct(), e))
    prepared = graph.prepare_edges(e, v, links_per_part=200)
    held = prepared.where("src = 'hub'").groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 3 and max(r["count"] for r in held) < 2500
    ranks = v.withColumn("rank", F.lit(1.0))
    got = {r.page: r.inflow for r in graph.inflow(prepared, ranks, links_per_part=200).collect()}
    assert got == pytest.approx({r.page: r.inflow for r in graph.inflow(e, ranks).collect()})
    assert len(got) == 5001


def test_adjacency_sorts_links_and_keeps_repeats(spark):
    recs, e, _ = fixture_graph(spark)
    got = {r.page: (r.outlinks, r.out_degree) for r in graph.adjacency(recs, e).collect()}
    assert got == {"A": (["B", "B", "C"], 3), "B": (["C", "X"], 2), "C": (["A", "C"], 2), "D": ([], 0), "E": (["A"], 1)}


def test_restarted_ranking_equals_an_unbroken_one(spark, tiny):
    want = {r.page: r.rank for r in plans.page_ranks_all(spark, tiny).collect()}
    got = {r.page: r.rank for r in plans.page_rank_restart(spark, tiny).collect()}
    assert got == pytest.approx(want, rel=1e-12)


def test_wanted_pages_are_the_vertices_without_a_record(spark, sf001, sf001_graph):
    vertices, edges = sf001_graph
    parsed = plans.parsed_pages(spark, sf001).select("page", "accepted").collect()
    accepted, named = {r.page for r in parsed if r.accepted}, {r.page for r in parsed}
    sources = {}
    for s, d in edges:
        sources.setdefault(d, []).append(s)
    want = {v: ("rejected" if v in named else "missing", len(sources[v]), len(set(sources[v])))
            for v in vertices if v not in accepted}
    got = {r.page: (r.status, r.n_links, r.n_pages) for r in plans.missing_page_targets(spark, sf001).collect()}
    assert got == want and {s for s, _, _ in got.values()} == {"rejected", "missing"}


def test_click_distances_match_a_breadth_first_search(spark, sf001, sf001_graph):
    vertices, edges = sf001_graph
    following, clicks, front = {}, {"Index_Portal": 0}, ["Index_Portal"]
    for s, d in edges:
        following.setdefault(s, set()).add(d)
    while front:
        reached = {d for s in front for d in following.get(s, ())} - set(clicks)
        clicks |= dict.fromkeys(reached, clicks[front[0]] + 1)
        front = list(reached)
    got = {r.page: r.clicks for r in plans.click_distances(spark, sf001).collect()}
    assert got == {v: clicks.get(v) for v in vertices}
    unknown = plans.click_distances(spark, sf001, start="No such page").collect()
    assert len(unknown) == len(vertices) and all(r.clicks is None for r in unknown)


def test_link_graph_is_read_without_the_texts(spark, tiny):
    parsed = plans.parsed_pages(spark, tiny, with_text=True)
    plan = plans.build_graph(parsed).edges._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<page:string,accepted:boolean,hrefs:array<string>>" in plan


def test_search_index_reads_only_article_text(spark, scratch):
    # Pages made up for the test.
    doctype = '<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" "x.dtd">'
    pages = [
        f'A:{doctype}<html>menu<div id="bodyContent">red<b>fox</b> the&nbsp;the<!-- hidden -->end<![CDATA[ing <i>]]><div id="bodycontent">once</div></div>foot</html>',
        'A:<html><div id="bodyContent">the R & D &amp; <a href="./B.html" title="no">fox,</a></div></html>',
        'B:<html><div id="bodyContent"><a href="./A.html"/> </div></html>',
        'C:<html><div id="bodyContent">the <a href="./A.html"/></div></html>',
        'X:<html><div id="bodyContent">the<br></div></html>',
    ]
    rows = [("f", i, p) for i, p in enumerate(pages)]
    spark.createDataFrame(rows, "dump_file STRING, line_no BIGINT, record STRING").write.parquet(f"{scratch}/page_dump.parquet")
    index = plans.run_page_search_index(spark, scratch, f"{scratch}/index").collect()
    ranks = {r.page: r["rank"] for r in plans.page_ranks_all(spark, scratch).collect()}
    assert all(r["rank"] == ranks[r.page] for r in index)
    assert {(r.word, r.page): r["count"] for r in index} == {
        ("red", "A"): 1, ("fox", "A"): 1, ("the", "A"): 3, ("ending", "A"): 1, ("<i>", "A"): 1, ("once", "A"): 1,
        ("R", "A"): 1, ("&", "A"): 2, ("D", "A"): 1, ("fox,", "A"): 1, ("the", "C"): 1}
    assert [r.page for r in index if r.word == "the"] == ["A", "C"]

import os
from collections import Counter

from pyspark.sql import functions as F
from tessera.plans import links as plans


def page(name, *targets, end="</div>"):
    # A page made up for the test.
    return f'{name}:<div id="bodyContent">' + "".join(f'<a href="./{t}.html"/>' for t in targets) + end


FILES = {
    "a": [page("A", "B", "B", "C"), page("B"), page("A", "C", "B", "B"), page("X", "A", end="<br>"), "no colon"],
    "b": [page("A", "B", "D"), page("B"), page("C", "A"), page("A", "Z", end="")],
    "c": [page("B", "A", end="<br>")],
    "d": [page("A", "D", "B"), page("B"), page("B", "B"), page("C", "A")],
}
# new, changed, same, added, removed, links
EXPECTED = {"a": (2, 0, 0, 3, 0, 3), "b": (1, 1, 1, 2, 2, 3), "c": (0, 0, 0, 0, 0, 3), "d": (0, 1, 2, 1, 0, 4)}


def dump(spark, name):
    return spark.createDataFrame(list(enumerate(FILES[name], 1)), "line_no BIGINT, record STRING")


def report(store):
    return {r[0]: tuple(r)[1:] for r in store.changes().collect()}


def edges(store):
    return Counter(map(tuple, store.edges().collect()))


def test_more_dump_files_take_no_more_spark_jobs(spark, scratch):
    def jobs(n_files):
        rows = [(f"f{i}", 1, page(f"P{i}", "A", f"P{i - 1}")) for i in range(n_files)]
        folder = f"{scratch}/{n_files}"
        spark.createDataFrame(rows, "dump_file STRING, line_no BIGINT, record STRING").write.parquet(f"{folder}/page_dump.parquet")
        spark.sparkContext.setJobGroup(folder, "merge")
        try:
            changes = plans.run_link_graph_changes(spark, folder, f"{folder}/store")
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert changes.count() == n_files
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))

    assert jobs(6) < 1.5 * jobs(2)


def test_leaky_job_keeps_any_page_name_in_a_table(spark, scratch):
    rows = [("f", 1, page("Paris,_Texas", "B")), ("f", 2, page("B", "Paris,_Texas", "C"))]
    spark.createDataFrame(rows, "dump_file STRING, line_no BIGINT, record STRING").write.parquet(os.path.join(scratch, "page_dump.parquet"))
    top = plans.run_page_rank_leaky_top100(spark, scratch, f"{scratch}/out", state="table")
    ranks = spark.read.parquet(f"{scratch}/out/state/ranks").where(F.col("step") == 10).select("page", "rank")
    assert {r.page for r in ranks.collect()} == {"Paris,_Texas", "B", "C"}
    assert {(r.page, r["rank"]) for r in top.collect()} <= {tuple(r) for r in ranks.collect()}

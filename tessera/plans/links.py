"""Link-graph jobs over the ``page_dump`` table: parse, graph, ranks, reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, links, ranking, related, text
from tessera.operators.link_store import LinkGraphStore
from tessera.operators.rank_store import RankStore
from tessera.session import ensure_checkpoint_dir, session_conf, work_dir
from tessera.sinks.text import write_graph_state, write_ranking
from tessera.sources.tables import read_table

KEYS = ("dump_file", "line_no")
PAGES_PER_BATCH = 512


def parsed_pages(spark: SparkSession, data_dir: str, lenient: bool = False, with_text: bool = False) -> DataFrame:
    """Every record validated, with its container links, materialised once.

    The parse is the expensive Python step, and several outputs (edges,
    vertices, counts) read its result, so it is checkpointed to the shared
    folder without the HTML. With their texts, pages are stored as a Parquet
    table there, from which the link graph is read without the texts.
    """
    ensure_checkpoint_dir(spark)
    dump = read_table(spark, data_dir, "page_dump")
    # Pages can be hundreds of kilobytes: small Arrow batches keep the
    # parser's memory per task bounded.
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(PAGES_PER_BATCH)}):
        parsed = links.parse_pages(dump, KEYS, lenient, with_text)
        if not with_text:
            return parsed.checkpoint(eager=True)
        folder = work_dir(spark, "parsed_pages")
        parsed.write.parquet(folder)
        return spark.read.parquet(folder)


@dataclass
class Graph:
    records: DataFrame   # accepted records: (page)
    edges: DataFrame     # (src, dst), one row per link occurrence
    vertices: DataFrame  # (page, out_degree, is_page)


def build_graph(parsed: DataFrame) -> Graph:
    records = parsed.where("accepted").select("page")
    edges = links.link_edges(links.container_links(parsed, KEYS))
    return Graph(records, edges, graph.vertex_degrees(records, edges))


def page_graph(spark: SparkSession, data_dir: str) -> Graph:
    return build_graph(parsed_pages(spark, data_dir))


# ---------------------------------------------------------------- parse

def page_dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every record, with the first failing test as reason."""
    return parsed_pages(spark, data_dir).select(*KEYS, "page", "accepted", "reason")


def container_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor href inside the article container of accepted pages."""
    return links.container_links(parsed_pages(spark, data_dir), KEYS)


def container_links_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container hrefs of pages that are not well-formed XML, read as tolerant HTML."""
    return links.lenient_container_links(parsed_pages(spark, data_dir, lenient=True), KEYS)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed page-to-page link occurrences ``(src, dst)``."""
    return page_graph(spark, data_dir).edges


def link_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lists of accepted pages: ``(page, outlinks, out_degree)``."""
    g = page_graph(spark, data_dir)
    return graph.adjacency(g.records, g.edges)


def run_link_graph_build(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the initial graph state as ``page->a,b->0.0`` lines; return the
    number of accepted page records. Names with ``,`` or ``->`` stop the job."""
    g = page_graph(spark, data_dir)
    state = graph.adjacency(g.records, g.edges).withColumn("rank", F.lit(0.0))
    write_graph_state(state, out_dir)
    return g.records.count()


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vertices, pages and link-only targets, with their out-degree."""
    return page_graph(spark, data_dir).vertices.select("page", "out_degree")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, pages, vertices, edges and dangling vertices, in one row."""
    g = page_graph(spark, data_dir)
    rec = g.records.agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("page").alias("n_pages")
    )
    ver = g.vertices.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.when(F.col("out_degree") == 0, F.lit(1))).alias("n_dangling"),
    )
    edg = g.edges.agg(F.count(F.lit(1)).alias("n_edges"))
    return rec.crossJoin(ver).crossJoin(edg).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("n_records", "n_pages", "n_vertices", "n_edges", "n_dangling")]
    )


def in_link_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most linked-to vertices; ties go to the larger name."""
    g = page_graph(spark, data_dir)
    counts = graph.in_link_counts(g.vertices, g.edges)
    return ranking.top_k(counts, [F.col("in_links").desc(), F.col("page").desc()], k)


def missing_page_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are linked to but were rejected or never written."""
    parsed = parsed_pages(spark, data_dir)
    return graph.wanted_pages(build_graph(parsed).edges, parsed)


def click_distances(spark: SparkSession, data_dir: str, start: str = "Index_Portal") -> DataFrame:
    """Fewest clicks from the portal page to every page, NULL where no path leads."""
    g = page_graph(spark, data_dir)
    return graph.click_distances(g.vertices, g.edges, start, work_dir(spark, "click_distances"))


def related_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """'See also' lists: for every page the ``k`` others that are most often linked from the same pages."""
    return related.related_pages(page_graph(spark, data_dir).edges, work_dir(spark, "related_pages"), k)


def link_graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump's files into a new stored graph and report what each file changed."""
    return run_link_graph_changes(spark, data_dir, work_dir(spark, "link_graph_changes"))


def run_link_graph_changes(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Bring the graph stored in ``store_dir`` up to date with the dump; files merged before are skipped.

    Returns the pages and links that every file added, changed and removed.
    """
    store = LinkGraphStore(spark, store_dir)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(PAGES_PER_BATCH)}):
        store.merge_files(read_table(spark, data_dir, "page_dump"))
    return store.changes()


# ---------------------------------------------------------------- ranks

def page_ranks_all(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """PageRank of every vertex after ``iterations`` fixed steps."""
    g = page_graph(spark, data_dir)
    return graph.pagerank(g.vertices, g.edges, iterations=iterations).select("page", "rank")


def _top100(ranks: DataFrame, k: int = 100) -> DataFrame:
    return ranking.top_k(ranks, [F.col("rank").desc(), F.col("page").desc()], k).select(
        "position", "page", "rank"
    )


def page_rank_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page dump to the 100 highest-ranked vertices."""
    return _top100(page_ranks_all(spark, data_dir))


def run_page_rank_top100(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """End-to-end ranking job writing one ``(rank,page)`` file, highest first."""
    top = page_rank_top100(spark, data_dir)
    write_ranking(top, out_dir, "rank", "page", style="pair")
    return top


def page_ranks_leaky_all(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Ranks of the variant that loses dangling mass and starts from 1/P."""
    g = page_graph(spark, data_dir)
    p = g.records.count()
    return graph.pagerank_leaky(g.vertices, g.edges, p, iterations=iterations).select("page", "rank")


def page_rank_leaky_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 distinct leaky rank values, each with the largest page name."""
    ranks = page_ranks_leaky_all(spark, data_dir)
    return ranking.top_k_distinct_scores(ranks, "rank", "page", 100)


def run_page_rank_leaky_top100(spark: SparkSession, data_dir: str, out_dir: str, state: str = "text") -> DataFrame:
    """Leaky ranking job that writes the graph state after parsing and after
    every step, then one ``rank<TAB>page`` file of the top distinct ranks.

    The text state stops at page names with ``,`` or ``->``. With ``state="table"``
    it is kept as a :class:`RankStore`, where names may hold any text.
    """
    if state not in ("text", "table"):
        raise ValueError("state must be 'text' or 'table'")
    g = page_graph(spark, data_dir)
    p = g.records.count()
    lists, store = graph.adjacency(g.vertices.select("page"), g.edges).select("page", "outlinks"), RankStore(spark, f"{out_dir}/state")

    def save(i: int, ranks: DataFrame) -> None:
        if state == "table":
            store.save(i, ranks)
        else:
            write_graph_state(lists.join(ranks.select("page", "rank"), "page"), f"{out_dir}/state/iter_{i:02d}")

    if state == "table":
        store.save_edges(g.edges)
    first = F.when(F.col("is_page"), F.lit(1.0 / p) if p else F.lit(0.0)).otherwise(F.lit(0.0))
    save(0, g.vertices.withColumn("rank", first))
    ranks = graph.pagerank_leaky(g.vertices, g.edges, p, on_step=save).select("page", "rank")
    top = ranking.top_k_distinct_scores(ranks, "rank", "page", 100)
    write_ranking(top, f"{out_dir}/ranking", "rank", "page", style="tab")
    return top


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank iterated to its fixed point, with the number of updates taken."""
    g = page_graph(spark, data_dir)
    ranks, steps = graph.pagerank_converged(g.vertices, g.edges)
    return ranks.select("page", "rank", F.lit(steps).cast("int").alias("iterations"))


def page_rank_restart(spark: SparkSession, data_dir: str, stop_after: int = 3, iterations: int = 10) -> DataFrame:
    """Rank in two runs: the first stops early, the second goes on from the state it stored.

    The second run gets nothing but the folder; the ranks equal those of an
    unbroken run, whatever the step it stopped after.
    """
    folder = work_dir(spark, "page_rank_restart")
    g = page_graph(spark, data_dir)
    first = RankStore(spark, folder)
    first.start(g.vertices, g.edges)
    first.run(stop_after)
    return RankStore(spark, folder).run(iterations).select("page", "rank")


# ---------------------------------------------------------------- search

def page_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search index under the shared folder and return it."""
    return run_page_search_index(spark, data_dir, work_dir(spark, "page_search_index"))


def run_page_search_index(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """For every word of the article texts, write the pages that hold it, highest rank first: ``(word, page, count, rank)``.

    The files follow the order of words and ranks, so a search reads few of them, and a word that
    stands on every page is spread over several.
    """
    parsed = parsed_pages(spark, data_dir, with_text=True)
    g = build_graph(parsed)
    words = text.word_count_by(parsed.where("accepted"), "page", "text")
    index = words.join(graph.pagerank(g.vertices, g.edges).select("page", "rank"), "page").select("word", "page", "count", "rank")
    order = [F.col("word"), F.col("rank").desc(), F.col("page")]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)

"""Jobs over a ranking checkpoint (the ``rank_state`` table).

A checkpoint lists pages with their out-links and ranks. Its vertices are
the pages of valid lines plus every link target; a page on several lines has
their links concatenated and the largest of their ranks; a target without a
line of its own starts at rank 0 with no links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, ranking
from tessera.sinks.text import write_graph_state, write_ranking
from tessera.sources.graph_state import parse_graph_state
from tessera.sources.tables import read_table

ALPHA = graph.ALPHA


def state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_graph_state(read_table(spark, data_dir, "rank_state"))


def graph_state_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid checkpoint lines as ``(state_file, line_no, page, outlinks, rank)``."""
    return state_lines(spark, data_dir).where("valid").select(
        "state_file", "line_no", "page", "outlinks", "rank"
    )


def rejected_line_count(spark: SparkSession, data_dir: str) -> int:
    """Number of checkpoint lines rejected as cut off or malformed."""
    return state_lines(spark, data_dir).where(~F.col("valid")).count()


def checkpoint_graph(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of a checkpoint: vertices carry out_degree and rank.

    Degrees and ranks are combined map-side; link lists are never gathered
    per page, so a page repeated on many lines costs no more than its edges.
    """
    edges = valid.select(F.col("page").alias("src"), F.explode("outlinks").alias("dst"))
    lines = valid.select("page", F.size("outlinks").cast("bigint").alias("d"), F.col("rank").alias("r"))
    targets = edges.select(
        F.col("dst").alias("page"), F.lit(0).cast("bigint").alias("d"), F.lit(None).cast("double").alias("r"),
    )
    vertices = lines.unionByName(targets).groupBy("page").agg(
        F.sum("d").alias("out_degree"),
        F.coalesce(F.max("r"), F.lit(0.0)).alias("rank"),
    )
    return vertices, edges


def link_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, outlinks)`` for writing a checkpoint; targets get empty lists."""
    return graph.adjacency(vertices.select("page"), edges).select("page", "outlinks")


def checkpoint_dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex count, dangling vertex count and their total rank, in one row."""
    vertices, _ = checkpoint_graph(graph_state_parse(spark, data_dir))
    return vertices.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.count(F.when(F.col("out_degree") == 0, F.lit(1))).alias("n_dangling"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
    ).select(F.col("n_vertices").cast("bigint"), F.col("n_dangling").cast("bigint"), "dangling_mass")


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flowing into each vertex with at least one incoming link."""
    vertices, edges = checkpoint_graph(graph_state_parse(spark, data_dir))
    return graph.inflow(edges, vertices)


def pagerank_step_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update applied to the stored ranks, used as given."""
    vertices, edges = checkpoint_graph(graph_state_parse(spark, data_dir))
    n = vertices.count()
    return graph.step(edges, vertices.select("page", "out_degree", "rank"), n).select("page", "rank")


def resume(lines: DataFrame, remaining: int = 3, out_dir: str | None = None) -> DataFrame:
    """Finish ``remaining`` steps from the ranks in parsed checkpoint ``lines``; with
    ``out_dir``, write a checkpoint after every step and the ``(rank,page)`` ranking file."""
    spark = lines.sparkSession
    vertices, edges = checkpoint_graph(lines.where("valid"))
    vertices = graph.prepare_vertices(vertices)
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "position INT, page STRING, rank DOUBLE")
    lists = link_lists(vertices, edges) if out_dir else None
    e = graph.prepare_edges(edges, vertices)

    def save(i: int, ranks: DataFrame) -> None:
        if out_dir:
            write_graph_state(lists.join(ranks, "page"), f"{out_dir}/state/iter_{i:02d}")

    ranks = graph.iterate(
        vertices.select("page", "out_degree", "rank"), remaining,
        lambda i, r: graph.step(e, r, n), save,
    )
    top = ranking.top_k(ranks.select("page", "rank"), [F.col("rank").desc(), F.col("page").desc()], 100)
    if out_dir:
        write_ranking(top, f"{out_dir}/ranking", "rank", "page", style="pair")
    return top


def run_pagerank_resume(lines: DataFrame, out_dir: str, remaining: int = 3) -> tuple[DataFrame, int]:
    """Resume a stopped run: report rejected checkpoint lines, write a new
    checkpoint after every step and the ranking file; return (top, rejected).

    ``lines`` comes from :func:`state_lines` or, for the text that an earlier
    run wrote, from :func:`tessera.sources.graph_state.read_graph_state_text`.
    """
    return resume(lines, remaining, out_dir), lines.where(~F.col("valid")).count()


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 after three more steps from the stored checkpoint."""
    return resume(state_lines(spark, data_dir), 3)


# ---------------------------------------------------------------- reference SQL

_VALID = r"""
WITH s AS (SELECT state_file, line_no, string_split(line, '->') AS f FROM rank_state),
valid AS (
  SELECT state_file, line_no, f[1] AS page,
         CASE WHEN f[2] = '' THEN []::VARCHAR[] ELSE string_split(f[2], ',') END AS outlinks,
         CAST(f[3] AS DOUBLE) AS rank
  FROM s
  WHERE len(f) = 3 AND f[1] <> ''
    AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)"""

GRAPH_STATE_PARSE_SQL = _VALID + """
SELECT state_file, line_no, page, outlinks, rank FROM valid
"""

_GRAPH = _VALID + """,
edges AS (SELECT page AS src, unnest(outlinks) AS dst FROM valid),
v AS (
  SELECT page, CAST(sum(d) AS BIGINT) AS out_degree, coalesce(max(r), 0.0) AS rank FROM (
    SELECT page, len(outlinks) AS d, rank AS r FROM valid
    UNION ALL SELECT dst, 0, NULL FROM edges
  ) GROUP BY page
),
n AS (SELECT count(*) AS n FROM v)"""

CHECKPOINT_DANGLING_MASS_SQL = _GRAPH + """
SELECT CAST(count(*) AS BIGINT) AS n_vertices,
       CAST(count(*) FILTER (WHERE out_degree = 0) AS BIGINT) AS n_dangling,
       coalesce(sum(rank) FILTER (WHERE out_degree = 0), 0.0) AS dangling_mass
FROM v
"""

RANK_CONTRIBUTIONS_SQL = _GRAPH + """
SELECT e.dst AS page, sum(v.rank / v.out_degree) AS inflow
FROM edges e JOIN v ON v.page = e.src
GROUP BY e.dst
"""


def _sql_step(prev: str, name: str) -> str:
    return f""",
{name}_d AS (SELECT coalesce(sum(rank) FILTER (WHERE out_degree = 0), 0.0) AS d FROM {prev}),
{name}_in AS (
  SELECT e.dst AS page, sum(p.rank / p.out_degree) AS inflow
  FROM edges e JOIN {prev} p ON p.page = e.src GROUP BY e.dst
),
{name} AS (
  SELECT p.page, p.out_degree,
         {ALPHA} / n.n + (1 - {ALPHA}) * ({name}_d.d / n.n + coalesce(i.inflow, 0.0)) AS rank
  FROM {prev} p LEFT JOIN {name}_in i ON i.page = p.page, {name}_d, n
)"""


PAGERANK_STEP_FROM_CHECKPOINT_SQL = _GRAPH + _sql_step("v", "r1") + """
SELECT page, rank FROM r1
"""

PAGERANK_RESUME_SQL = (
    _GRAPH + _sql_step("v", "r1") + _sql_step("r1", "r2") + _sql_step("r2", "r3")
    + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page DESC) AS INTEGER) AS position, page, rank
FROM r3 ORDER BY rank DESC, page DESC LIMIT 100
"""
)

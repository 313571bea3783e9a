"""Link graphs and PageRank.

The graph is kept as an edge table ``(src, dst)`` with one row per link
occurrence and a vertex table ``(page, out_degree)``; no vertex is ever held
as one adjacency row, so a hub page costs no more memory than its edges.

Every PageRank step is a join of the edges with the current ranks, a
map-side combined sum per ``dst`` and a left join back onto the vertices. A
page's edges are dealt to as many parts as its out-degree needs, so a page
that links everywhere is spread over tasks. Edges are hash-partitioned by
``(src, part)`` once and materialised; a step moves one small row per vertex
and part to them, and the per-destination partial sums back to the ranks,
which stay hash-partitioned by ``page``. Each step's ranks are checkpointed
to the shared folder, which keeps the plan flat across steps and lets a lost
executor recompute only the current step. Ranks are summed exactly, so pages
that tie keep equal ranks whatever the order and number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.exact import double_sum
from tessera.session import ensure_checkpoint_dir, session_conf

ALPHA = 0.15
LINKS_PER_PART = 1_000_000
BROADCAST_ROWS = 1_000_000


def adjacency(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per distinct page: ``(page, outlinks, out_degree)``.

    ``outlinks`` concatenates the links of all the page's records, sorted
    in binary order and never de-duplicated; a page without links has an
    empty array. Link-only targets get no row.
    """
    names = pages.select("page").distinct()
    lists = edges.groupBy(F.col("src").alias("page")).agg(
        F.sort_array(F.collect_list("dst")).alias("outlinks")
    )
    joined = names.join(lists, "page", "left")
    outlinks = F.coalesce(F.col("outlinks"), F.array().cast("array<string>"))
    return joined.select("page", outlinks.alias("outlinks"), F.size(outlinks).cast("bigint").alias("out_degree"))


def vertex_degrees(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex (pages and link targets): ``(page, out_degree, is_page)``.

    Out-degree counts duplicate links and all records of a page; it is 0
    for a page without links and for a target without an accepted record.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    parts = (
        pages.select("page", zero.alias("d"), F.lit(True).alias("p"))
        .unionByName(edges.select(F.col("src").alias("page"), one.alias("d"), F.lit(False).alias("p")))
        .unionByName(edges.select(F.col("dst").alias("page"), zero.alias("d"), F.lit(False).alias("p")))
    )
    return parts.groupBy("page").agg(F.sum("d").alias("out_degree"), F.max("p").alias("is_page"))


def in_link_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Incoming link occurrences per vertex, 0 for a vertex nobody links to."""
    counts = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))
    return vertices.select("page").join(counts, "page", "left").select(
        "page", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")
    )


def _static_plan(spark):
    # Adaptive execution hides the output partitioning of a plan from the
    # checkpoint, and a later join would then reshuffle edges and ranks. The
    # steps are planned statically instead, so that both stay where they are.
    return session_conf(spark, {"spark.sql.adaptive.enabled": "false"})


def _materialise(df: DataFrame, *keys: str) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if keys:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    with _static_plan(spark):
        return df.checkpoint(eager=True)


def prepare_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices or ranks hash-partitioned by ``page`` and materialised, ready for :func:`iterate`."""
    return _materialise(vertices, "page")


def _parts(out_degree: Column, links_per_part: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(out_degree / links_per_part)).cast("int")


def prepare_edges(edges: DataFrame, vertices: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """Distinct edges ``(src, part, dst, mult)``, hash-partitioned by ``(src, part)``
    and materialised for reuse across steps.

    Repeated links (and every copy of a repeated page record) collapse into
    one row with their number in ``mult``. A page has one part for every
    ``links_per_part`` of its out-degree in ``vertices``; its edges are dealt
    to them by target. Only pages with several parts are looked up: they are
    broadcast while they are few, and joined by a shuffle beyond that.
    """
    weighted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("mult"))
    hubs = vertices.where(F.col("out_degree") > links_per_part).select(
        F.col("page").alias("src"), _parts(F.col("out_degree"), links_per_part).alias("_parts")
    )
    few = hubs.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    part = F.pmod(F.xxhash64("dst"), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = weighted.join(F.broadcast(hubs) if few else hubs, "src", "left").select(
        "src", part.alias("part"), "dst", "mult"
    )
    return _materialise(dealt, "src", "part")


def inflow(edges: DataFrame, ranks: DataFrame, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """``(page, inflow)``: Σ rank(u)/out_degree(u) over edges u -> page.

    ``edges`` has one row per link occurrence, or comes from
    :func:`prepare_edges` with the same ``links_per_part``.
    """
    shares = ranks.where(F.col("out_degree") > 0).select(
        F.col("page").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share"), "out_degree"
    )
    if "part" in edges.columns:
        parts = F.sequence(F.lit(0), _parts(F.col("out_degree"), links_per_part) - 1)
        joined = edges.join(shares.select("src", "share", F.explode(parts).alias("part")), ["src", "part"])
        weight = F.col("share") * F.col("mult")
    else:
        joined, weight = edges.join(shares, "src"), F.col("share")
    return joined.groupBy(F.col("dst").alias("page")).agg(double_sum(weight).alias("inflow"))


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: total rank of vertices without out-links (0 when there are none)."""
    return ranks.where(F.col("out_degree") == 0).agg(
        F.coalesce(double_sum("rank"), F.lit(0.0)).alias("dangling_mass")
    )


def step(edges: DataFrame, ranks: DataFrame, n_vertices: int, alpha: float = ALPHA) -> DataFrame:
    """One PageRank update with dangling mass spread evenly over all vertices.

    ``r'(v) = alpha/N + (1 - alpha) * (D/N + inflow(v))``. A graph without
    vertices stays empty.
    """
    n_vertices = max(1, n_vertices)
    mass = F.broadcast(dangling_mass(ranks))
    joined = ranks.join(inflow(edges, ranks), "page", "left").crossJoin(mass)
    new_rank = F.lit(alpha / n_vertices) + F.lit(1.0 - alpha) * (
        F.col("dangling_mass") / F.lit(float(n_vertices)) + F.coalesce(F.col("inflow"), F.lit(0.0))
    )
    return joined.select("page", "out_degree", new_rank.alias("rank"))


def leaky_step(edges: DataFrame, ranks: DataFrame, jump_base: int, alpha: float = ALPHA) -> DataFrame:
    """One update that drops dangling mass: ``r'(v) = alpha/M + (1 - alpha) * inflow(v)``."""
    joined = ranks.join(inflow(edges, ranks), "page", "left")
    new_rank = F.lit(alpha / jump_base) + F.lit(1.0 - alpha) * F.coalesce(F.col("inflow"), F.lit(0.0))
    return joined.select("page", "out_degree", new_rank.alias("rank"))


def iterate(
    ranks: DataFrame,
    steps: int,
    update: Callable[[int, DataFrame], DataFrame],
    on_step: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """Apply ``update(i, ranks)`` ``steps`` times, materialising every step.

    Ranks made from :func:`prepare_vertices` stay partitioned by page, so no
    step moves them.
    """
    for i in range(1, steps + 1):
        ranks = _materialise(update(i, ranks))
        if on_step is not None:
            on_step(i, ranks)
    return ranks


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    alpha: float = ALPHA,
    iterations: int = 10,
    on_step: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` steps from ``1/N``: ``(page, out_degree, rank)``.

    Ranks sum to 1; an empty graph gives an empty result.
    """
    vertices = prepare_vertices(vertices)
    n = vertices.count()
    if n == 0:
        return vertices.select("page", "out_degree", F.lit(0.0).alias("rank")).limit(0)
    e = prepare_edges(edges, vertices)
    start = vertices.select("page", "out_degree", F.lit(1.0 / n).alias("rank"))
    return iterate(start, iterations, lambda i, r: step(e, r, n, alpha), on_step)


def pagerank_leaky(
    vertices: DataFrame,
    edges: DataFrame,
    n_records: int,
    alpha: float = ALPHA,
    iterations: int = 10,
    on_step: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """The variant that loses dangling mass and starts from the page-record count.

    ``vertices`` carries ``is_page``; pages start at ``1/P`` and link-only
    targets at 0. The jump term uses P in the first step and N afterwards.
    """
    vertices = prepare_vertices(vertices)
    n = vertices.count()
    if n == 0 or n_records == 0:
        return vertices.select("page", "out_degree", F.lit(0.0).alias("rank")).limit(0)
    e = prepare_edges(edges, vertices)
    start = vertices.select(
        "page", "out_degree",
        F.when(F.col("is_page"), F.lit(1.0 / n_records)).otherwise(F.lit(0.0)).alias("rank"),
    )
    return iterate(start, iterations, lambda i, r: leaky_step(e, r, n_records if i == 1 else n, alpha), on_step)


def pagerank_converged(
    vertices: DataFrame,
    edges: DataFrame,
    alpha: float = ALPHA,
    tolerance: float = 1e-10,
    max_iterations: int = 10_000,
    on_step: Callable[[int, int], None] | None = None,
) -> tuple[DataFrame, int]:
    """PageRank at its fixed point, and the number of updates it took.

    Dangling mass and random jumps reach all vertices alike, so the fixed point is the solution of
    ``x(v) = 1 + (1 - alpha) * inflow(v)``, scaled to sum to 1. Every vertex starts with 1 and passes on only what it
    has gained since it last did so; a vertex whose gain is below ``tolerance`` of its rank keeps it for later. So settled
    vertices send nothing, and the last updates move few rows. Nothing is ever subtracted, which keeps small ranks precise.
    The gains left over at the end could raise a rank by ``tolerance`` for every link of the walks that reach it, some
    ``1 / alpha`` on average. ``on_step`` gets the number of each update and how many vertices sent something in it.
    """
    vertices = prepare_vertices(vertices)
    n = vertices.count()
    if n == 0:
        return vertices.select("page", "out_degree", F.lit(0.0).alias("rank")).limit(0), 0
    e = prepare_edges(edges, vertices)
    sends = (F.col("out_degree") > 0) & (F.col("gain") > tolerance * F.col("rank"))
    state = vertices.select("page", "out_degree", F.lit(1.0).alias("rank"), F.lit(1.0).alias("gain"))
    for i in range(1, max_iterations + 1):
        senders = state.where(sends)
        if on_step is not None:
            on_step(i, senders.count())
        passed = inflow(e, senders.select("page", "out_degree", F.col("gain").alias("rank")))
        new = F.lit(1.0 - alpha) * F.coalesce(F.col("inflow"), F.lit(0.0))
        state = _materialise(state.join(passed, "page", "left").select(
            "page", "out_degree", (F.col("rank") + new).alias("rank"),
            (F.when(sends, F.lit(0.0)).otherwise(F.col("gain")) + new).alias("gain"),
        ))
        if state.where(sends).isEmpty():
            total = state.agg(double_sum("rank")).first()[0]
            return state.select("page", "out_degree", (F.col("rank") / total).alias("rank")), i
    raise RuntimeError(f"PageRank did not converge in {max_iterations} updates")


def wanted_pages(edges: DataFrame, records: DataFrame) -> DataFrame:
    """Link targets without an accepted record: ``(page, status, n_links, n_pages)``.

    ``records`` has ``page`` and ``accepted``. The status is ``rejected``
    when all records of that name were rejected and ``missing`` when there
    are none. Links are first summed by source, so a target that everybody
    links to reaches the exchange as partial sums.
    """
    names = records.where(F.col("page").isNotNull()).groupBy("page").agg(F.max("accepted").alias("accepted"))
    wanted = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("dst").alias("page")).agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_pages")
    )
    status = F.when(F.col("accepted").isNull(), F.lit("missing")).otherwise(F.lit("rejected"))
    lost = wanted.join(names, "page", "left").where(~F.coalesce("accepted", F.lit(False)))
    return lost.select("page", status.alias("status"), "n_links", "n_pages")


def click_distances(vertices: DataFrame, edges: DataFrame, start: str, folder: str) -> DataFrame:
    """Fewest links from ``start`` to every vertex: ``(page, clicks)``, NULL without a path.

    The search goes outwards one click at a time and stores the pages first
    reached by each click in ``folder``, so a lost executor repeats only the
    current click. It ends at the first click that reaches nothing new.
    """
    spark = vertices.sparkSession
    edges.select("src", "dst").distinct().write.parquet(f"{folder}/edges")
    vertices.where(F.col("page") == start).select("page").write.parquet(f"{folder}/reached/clicks=0")
    clicks = 0
    while True:
        reached = spark.read.schema("page STRING, clicks INT").parquet(f"{folder}/reached")
        last = reached.where(F.col("clicks") == clicks)
        if last.isEmpty():
            return vertices.select("page").join(reached, "page", "left")
        found = spark.read.parquet(f"{folder}/edges").join(last.select(F.col("page").alias("src")), "src", "left_semi")
        clicks += 1
        found.select(F.col("dst").alias("page")).distinct().join(reached, "page", "left_anti").write.parquet(
            f"{folder}/reached/clicks={clicks}"
        )

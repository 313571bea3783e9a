"""Near copies of embeddings, found by a pivot-permutation index and verified by their cosine.

A vector is described by its nearest reference points in order of nearness, measured by the inner product. The points are
drawn from a normal distribution, so how many of them two vectors have in common depends on the cosine of the two
alone, never on how the table is spread: of pairs at 0.98, fewer than one in 10,000 share less than ``SHARED``.

Vectors are entered in the inverted lists of their points. Two sets of ``NEAREST`` points with ``SHARED`` in common also
have one in common among the first ``NEAREST - SHARED + 1`` of each, in order of number, so the other lists are left out.
A pair is counted and verified in the list of the first point that both have. Long lists are cut into sides, and each pair of
sides is one piece of work; it returns one row for each linked vector, never one for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.near_copies import connected
from tessera.session import work_dir

NEAREST, SHARED = 12, 5
SIDE = 2048
_EARLIER = 1000.0


def reference_points(count: int, width: int) -> np.ndarray:
    """The same points for the same arguments in every task."""
    return np.random.default_rng(23).normal(size=(count, width))


def nearest_points(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Numbers of the ``NEAREST`` points for each vector, nearest first; of equally near ones the smaller number is nearer."""
    return np.argsort(-(vectors @ points.T), axis=1, kind="stable")[:, :NEAREST]


def roots(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links the first row that it is connected with."""
    found = np.full(len(linked), -1)
    for start in range(len(linked)):
        if found[start] < 0:
            found[start], front = start, np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (found < 0))
                found[front] = start
    return found


def linked_rows(units: np.ndarray, points: np.ndarray, own: int, sides: np.ndarray, least: float) -> np.ndarray:
    """Matrix of the links that belong to the list of the point ``own``: verified pairs whose first common point it is.

    If the rows come from two sides of a list, only pairs of different sides count.
    """
    names, column = np.unique(points, return_inverse=True)
    held = np.zeros((len(units), len(names)), np.float32)
    held[np.arange(len(units))[:, None], column.reshape(points.shape)] = 1
    weighed = held * np.where(names < own, _EARLIER, 1).astype(np.float32)
    links = np.zeros((len(units), len(units)), bool)
    for start in range(0, len(units), 512):
        part = slice(start, start + 512)
        common = held[part] @ weighed.T
        links[part] = (common >= SHARED) & (common < _EARLIER) & (units[part] @ units.T >= least)
    if sides.min() != sides.max():
        links &= sides[:, None] != sides
    np.fill_diagonal(links, False)
    return links | links.T


def near_vector_groups(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", within: str = "label") -> DataFrame:
    """Links and groups of near copies: ``(key, n_links, component_id, kept)``, one row for each input row.

    Vectors link if their cosine is at least ``least`` and their values in the column ``within`` are equal and not null.
    ``component_id`` is the smallest key that links lead to, and ``kept`` marks the row that has it. Rows whose vector is
    null, empty, zero or holds null or non-finite components link with nothing, and neither do vectors of different length. Equal
    vectors are indexed once and count as one link each. Keys must be integers; rows that share a key are in one group.
    The index suits ``least`` from 0.98 on. There are 256 reference points, or a quarter of the root of the number
    of vectors if that is more, so lists grow more slowly than the table.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "near_vectors")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(within).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("key").isNotNull() & F.col("label").isNotNull() & finite, F.xxhash64("label", "vector")))
    nodes = rows.where("node IS NOT NULL").groupBy("node", "label", "vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "nodes")
    n_points = max(256, int(nodes.count() ** 0.5 / 4))

    described = StructType([*nodes.schema, *StructType.fromDDL("points array<int>, width int")])

    def describe(batches):
        points: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column("vector")
            widths = np.diff(column.offsets.to_numpy())
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                if width not in points:
                    points[width] = reference_points(n_points, width)
                near = nearest_points(_units(part.column("vector")), points[width]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, NEAREST, np.int32)), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(np.full(len(part), width, np.int32))], names=described.names)

    entries = nodes.mapInArrow(describe, described).withColumn("point", F.explode(F.slice(F.array_sort("points"), 1, NEAREST - SHARED + 1)))
    place = ["label", "width", "point"]
    long_lists = entries.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / SIDE).alias("parts")).where("parts > 1")
    entries = entries.join(long_lists, place, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    sided = entries.withColumn("side", F.pmod("node", "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tiles = sided.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("parts", "other", "width")

    def link(tile: pa.Table) -> pa.Table:
        node, first, copies, side = (tile.column(c).to_numpy() for c in ("node", "first", "copies", "side"))
        tile = tile.combine_chunks()
        points = tile.column("points").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        units = _units(tile.column("vector").combine_chunks())
        whole = tile.column("low")[0] == tile.column("high")[0] or side.min() != side.max()
        links = linked_rows(units, points, tile.column("point")[0].as_py(), side, least) if whole else np.zeros((len(node), len(node)), bool)
        linked = np.flatnonzero(links.any(axis=1))
        links = links[np.ix_(linked, linked)]
        n = links.astype(np.float64) @ copies[linked]
        return pa.table({"node": node[linked], "links": n.astype(np.int64), "a": first[linked], "b": first[linked][roots(links)]})

    tiles = tiles.groupBy("label", F.size("vector"), "point", "low", "high")
    found = stored(tiles.applyInArrow(link, "node long, links long, a long, b long"), "links")
    groups = connected(found, f"{folder}/groups").select(F.col("node").alias("first"), "group")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "first", "copies").join(totals, "node", "left").join(groups, "first", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("group", "first").alias("group"))
    component = F.coalesce("group", "key")
    return rows.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))


def _units(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))

"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt out to shards, and each shard's task builds one tree. One added
coordinate brings all vectors of a shard to the same length, which turns the largest
inner product into the smallest distance, so the triangle inequality holds.
A subtree is skipped if its least possible distance exceeds ``factor`` times that of
the worst neighbour found so far; a factor of one gives exact search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
#: Places kept beyond the wanted ones while searching, since scores of equal vectors may differ in their last bits there.
SPARE = 8
FACTORS = (0.3, 0.5, 0.7)
RECALL = 0.95


def first_places(scores: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores in each row; of equal scores those with the smallest keys."""
    top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    last = np.take_along_axis(scores, top, 1).min(axis=1, keepdims=True)
    tied = np.flatnonzero((scores >= last).sum(axis=1) > n)
    top[tied] = np.lexsort((keys[tied], -scores[tied]), axis=1)[:, :n]
    return top


class VantageTree:
    """Search tree over the different vectors of one shard; equal vectors share an entry that lists their keys."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((keys, *vectors.T))
        keys, vectors = keys[order], vectors[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1))
        keys, vectors = keys[new], vectors[new]
        first = np.ones(len(keys), bool)
        first[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        self.starts = np.append(np.flatnonzero(first), len(keys))
        self.keys, points = keys, vectors[first].astype(np.float64)
        squares = (points**2).sum(axis=1)
        self.length2 = squares.max(initial=0)
        self.raised = np.column_stack([points, np.sqrt(self.length2 - squares)])
        self.points, self.order = points, np.arange(len(points))
        self.root = self._build(0, len(points), np.random.default_rng(7))
        self.sorted_points = points[self.order]

    def _build(self, low: int, high: int, rng: np.random.Generator) -> tuple:
        if high - low <= LEAF:
            return (low, high)
        own = self.order[low:high]
        vantage = self.raised[own[rng.integers(len(own))]]
        distance = np.sqrt(((self.raised[own] - vantage) ** 2).sum(axis=1))
        ranks, middle = np.argsort(distance, kind="stable"), len(own) // 2
        self.order[low:high] = own[ranks]
        return (low, high, vantage, distance[ranks[middle - 1]], distance[ranks[middle]],
                self._build(low, low + middle, rng), self._build(low + middle, high, rng))

    def search(self, query_keys: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, key and inner product of up to ``k`` neighbours for each query, without the query's own key."""
        queries, wide = queries.astype(np.float64), k + 1 + SPARE
        best = np.full((len(queries), wide), -np.inf)
        entry = np.full((len(queries), wide), -1)
        smallest = np.append(self.keys[self.starts[:-1]], np.iinfo(np.int64).max)
        lengths2 = (queries**2).sum(axis=1) + self.length2

        def visit(node: tuple, rows: np.ndarray, home: bool) -> None:
            """First every query goes down to the leaf where it lies, then to all others that may hold nearer vectors."""
            if not len(rows):
                return
            low, high = node[:2]
            if len(node) == 2:
                if not home:
                    rows = rows[at_home[rows] != low]
                at_home[rows] = low if home else at_home[rows]
                scores = np.hstack([best[rows], queries[rows] @ self.sorted_points[low:high].T])
                entries = np.hstack([entry[rows], np.broadcast_to(self.order[low:high], (len(rows), high - low))])
                top = first_places(scores, smallest[entries], wide)
                best[rows], entry[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(entries, top, 1)
                return
            vantage, inner_end, outer_start, inner, outer = node[2:]
            to = np.sqrt(np.maximum(lengths2[rows] - 2 * (queries[rows] @ vantage[:-1]), 0))
            if home:
                near = to <= (inner_end + outer_start) / 2
                visit(inner, rows[near], home)
                visit(outer, rows[~near], home)
                return
            least = np.partition(best[rows], SPARE, axis=1)[:, SPARE]
            worst = factor * np.sqrt(np.maximum(lengths2[rows] - 2 * least, 0)) * (1 + 1e-9) + 1e-9  # ties stay
            visit(inner, rows[to - inner_end <= worst], home)
            visit(outer, rows[outer_start - to <= worst], home)

        at_home = np.full(len(queries), -1)
        for home in (True, False):
            visit(self.root, np.arange(len(queries)), home)
        row, place = np.nonzero(entry >= 0)
        found = entry[row, place]
        scores = (self.points[found] * queries[row]).sum(axis=1)
        copies = np.minimum(self.starts[found + 1] - self.starts[found], wide)  # the smallest keys of equal vectors
        row, scores, start = (np.repeat(x, copies) for x in (row, scores, self.starts[found]))
        keys = self.keys[start + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)]
        other = keys != query_keys[row]
        row, keys, scores = row[other], keys[other], scores[other]
        order = np.lexsort((keys, -scores, row))
        row, keys, scores = row[order], keys[order], scores[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[kept], keys[kept], scores[kept]

    def fitting_factor(self, query_keys: np.ndarray, queries: np.ndarray, k: int) -> float:
        """The smallest factor that finds ``RECALL`` of what exact search finds for some of the queries."""
        some = slice(None, None, -(-len(queries) // 64))
        exact = {*zip(*(x.tolist() for x in self.search(query_keys[some], queries[some], k, 1.0)[:2]))}
        for factor in FACTORS:
            found = {*zip(*(x.tolist() for x in self.search(query_keys[some], queries[some], k, factor)[:2]))}
            if len(exact & found) >= RECALL * len(exact):
                return factor
        return 1.0


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float | None = None, shard_rows: int = 16_384,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``(query_id, rank, key, score)``.

    Ties go to the smaller key and a query never finds its own key. Without a ``factor`` each shard measures on up to 64
    queries which one is enough, up to exact search. Rows that repeat a key and its vector count once; of different vectors
    with one query key the smallest one asks. Vectors that are null,
    zero, or hold a null or non-finite component take no part; all others must have one length. The number of shards
    follows from the number of vectors, so that a tree always fits into one task.
    """
    def usable(rows: DataFrame) -> DataFrame:
        numbers = F.col(vector).cast("array<double>")
        plain = rows.select(F.col(key).cast("long").alias("key"), numbers.alias("vector")).where("key IS NOT NULL AND vector IS NOT NULL")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return plain.where(finite & F.exists("vector", lambda x: x != 0))

    own, asked = usable(vectors), usable(queries).groupBy("key").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-own.count() // shard_rows))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = own.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "key", "vector").unionByName(
        asked.select(every.alias("shard"), F.lit(1).alias("asks"), "key", "vector"))

    def matrix(part: pa.RecordBatch) -> np.ndarray:
        column = part.column("vector")
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(batches):
        shard, tree, held, own_factor = None, None, [], factor
        for batch in batches:
            numbers, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy()
            edges = np.flatnonzero(np.diff(numbers * 2 + asks)) + 1
            for start, end in zip([0, *edges], [*edges, len(numbers)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if numbers[start] != shard:
                    shard, tree, held = numbers[start], None, []
                keys = part.column("key").to_numpy()
                if not asks[start]:
                    held.append((keys, matrix(part)))
                    continue
                if tree is None and held:
                    tree, held = VantageTree(*(np.concatenate(x) for x in zip(*held))), []
                    own_factor = factor or tree.fitting_factor(keys, matrix(part), k)
                if tree is not None:
                    row, found, scores = tree.search(keys, matrix(part), k, own_factor)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array(found), pa.array(scores)], names=["query_id", "found", "score"])

    dealt = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(search, "query_id long, found long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")

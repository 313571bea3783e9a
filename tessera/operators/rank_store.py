"""Ranking runs that can stop after any step and go on from what they stored.

A run's folder holds the link graph in ``edges`` and the ranks after step
``n`` in ``ranks/step=<n>``, as Parquet, so page names may hold any text. The
first ranks are stored after the edges. A step counts once Spark has marked
its folder as complete; a half-written one is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.session import complete_numbers


class RankStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def start(self, vertices: DataFrame, edges: DataFrame) -> None:
        """Store the graph and its even start ranks as step 0."""
        self.save_edges(edges)
        vertices = graph.prepare_vertices(vertices.select("page", "out_degree"))
        self.save(0, vertices.withColumn("rank", F.lit(1.0 / max(1, vertices.count()))))

    def save_edges(self, edges: DataFrame) -> None:
        edges.select("src", "dst").write.mode("overwrite").parquet(f"{self.path}/edges")

    def save(self, step: int, ranks: DataFrame) -> None:
        ranks.select("page", "out_degree", "rank").write.mode("overwrite").parquet(f"{self.path}/ranks/step={step}")

    def ranks(self, step: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ranks/step={step}")

    def last_step(self) -> int:
        """The latest completely stored step."""
        steps = complete_numbers(self.spark, f"{self.path}/ranks", "step")
        if not steps:
            raise ValueError(f"no complete ranks are stored in {self.path}")
        return max(steps)

    def run(self, until: int, alpha: float = graph.ALPHA) -> DataFrame:
        """Go on from the last stored step, storing every step up to ``until``, and return its ranks."""
        done = self.last_step()
        if done >= until:
            return self.ranks(until)
        ranks = graph.prepare_vertices(self.ranks(done))
        n = ranks.count()
        if n:
            edges = graph.prepare_edges(self.spark.read.parquet(f"{self.path}/edges"), ranks)
            graph.iterate(
                ranks, until - done, lambda i, r: graph.step(edges, r, n, alpha), lambda i, r: self.save(done + i, r)
            )
        return self.ranks(until) if n else ranks

"""Pages related by the pages that link to them: exact top-k overlap of in-link sets.

Pages with equal in-link sets form one class and are compared once. Two classes that share a source with few
links meet in a join on that source. Sources with many links never pair their targets that way: the
pieces of work of such a source hold a bounded number of classes and return only the best partners of each. A class
takes part there only if its sources with many links could still lift a new partner into its list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINKS_TO_JOIN = 256
SIDE = 2048
_EARLIER = 2.0**20


def _top(rows: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    # Spark keeps the first k rows of a key in every task before the shuffle, so no key gets large.
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("place") <= k)


def best_partners(tile: pa.Table, source: int, k: int) -> pa.Table:
    """The best partners among the candidates of one source for each asking class, by what their sources with many links have in common.

    Pairs that also share an earlier source with many links belong to that one's pieces of work.
    """
    asks = tile.column("asks").to_numpy(zero_copy_only=False)
    order = np.argsort([x.encode() for x in tile.column("lead").to_pylist()])[::-1]  # of equal partners the later name comes first
    own, other = order[asks[order]], order[~asks[order]]
    lists = tile.column("longs").combine_chunks()
    names, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    held = np.zeros((len(tile), len(names)), np.float32)
    held[np.repeat(np.arange(len(tile)), np.diff(lists.offsets.to_numpy())), column] = 1
    shared = held[own].astype(np.float64) @ (held[other] * np.where(names < source, _EARLIER, 1)).T
    shared = np.where(shared < _EARLIER, shared, 0)
    n, lead = tile.column("n").to_numpy(), np.array(tile.column("lead").to_pylist(), object)
    shared[lead[own][:, None] == lead[other]] = 0
    alike = shared / (n[own][:, None] + n[other] - shared)
    last = np.partition(alike, max(0, len(other) - k), axis=1)[:, max(0, len(other) - k)][:, None] if len(other) else np.zeros((len(own), 1))
    last = np.maximum(last, tile.column("least").to_numpy()[own][:, None])
    ties = alike == last
    row, at = np.nonzero((shared > 0) & ((alike > last) | ties & (np.cumsum(ties, axis=1) <= k)))
    return pa.table({"a": lead[own[row]].tolist(), "b": lead[other[at]].tolist(), "shared": shared[row, at].astype(np.int64)},
                    schema=pa.schema([("a", pa.string()), ("b", pa.string()), ("shared", pa.int64())]))


def related_pages(edges: DataFrame, folder: str, k: int = 10, links_to_join: int = LINKS_TO_JOIN, side: int = SIDE) -> DataFrame:
    """The ``k`` pages whose in-link sets overlap most with each page's own: ``(page, position, related, shared, similarity)``.

    ``edges`` holds ``(src, dst)``; repeated links count once. ``similarity`` is the shared number of linking pages over
    the number that link to either, and ties go to the later name. Pages that share no linking page with another have no
    rows. Intermediate tables are written under ``folder``.
    """
    spark = edges.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").distinct(), "links")
    # Equal sets have equal sizes and equal sums of two hashes of their members.
    sets = links.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src").cast("decimal(38,0)")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "src")).alias("two"))
    sets = stored(sets.select("page", "n", F.xxhash64("n", "one", "two").alias("class")), "sets")
    first = _top(sets, "class", [F.desc("page")], k + 1).groupBy("class").agg(F.max("n").alias("n"), F.reverse(F.array_sort(F.collect_list("page"))).alias("names"))
    classes = stored(first.withColumn("lead", F.col("names")[0]), "classes")  # the last name stands for the class

    entries = links.join(classes.select(F.col("lead").alias("dst")), "dst").select("src", F.col("dst").alias("lead"))
    entries = stored(entries.join(entries.groupBy("src").agg(F.count(F.lit(1)).alias("links")), "src"), "entries")
    short, long = entries.where(F.col("links") <= links_to_join), entries.where(F.col("links") > links_to_join).withColumn("source", F.xxhash64("src"))
    sized = stored(classes.select("lead", "n", F.size("names").alias("pages")).join(
        long.groupBy("lead").agg(F.sort_array(F.collect_set("source")).alias("longs")), "lead", "left").withColumn(
        "longs", F.coalesce("longs", F.array().cast("array<long>"))), "sized")

    alike = F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))
    one, two = sized.select(F.col("lead").alias("a"), "n", F.col("longs").alias("p")), sized.select(F.col("lead").alias("b"), F.col("n").alias("m"), F.col("longs").alias("q"))
    pairs = short.select("src", F.col("lead").alias("a")).join(short.select("src", F.col("lead").alias("b")), "src").where("a <> b")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")).join(one, "a").join(two, "b")
    pairs = pairs.withColumn("shared", F.col("common") + F.size(F.array_intersect("p", "q"))).withColumn("alike", alike)
    found = stored(_top(pairs, "a", [F.desc("alike"), F.desc("b")], k).select("a", "b", "shared", "alike", "place"), "joined")

    # The similarity that a new partner must reach; classes of more than k pages have enough of their own.
    least = found.where(F.col("place") == k).select(F.col("a").alias("lead"), F.col("alike").alias("least"))
    open_ones = sized.where((F.size("longs") > 0) & (F.col("pages") <= k)).join(least, "lead", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
    open_ones = open_ones.where(F.size("longs") / F.col("n") >= F.col("least")).select("lead", "least")
    entries = long.select("source", "links", "lead").join(sized, "lead").join(open_ones, "lead", "left")
    asking = entries.where("least IS NOT NULL").groupBy("source").agg(F.ceil(F.count(F.lit(1)) / side).alias("asking"))
    entries = entries.join(asking, "source").withColumns({"parts": F.ceil(F.col("links") / side), "least": F.coalesce("least", F.lit(-1.0))})
    slot = F.xxhash64("lead")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    columns = ["source", "lead", "n", "longs", "least"]
    tiles = entries.where("least >= 0").select(*columns, F.lit(True).alias("asks"), F.pmod(slot, "asking").alias("x"), every("parts").alias("y")).unionByName(
        entries.select(*columns, F.lit(False).alias("asks"), F.pmod(slot, "parts").alias("y"), every("asking").alias("x")))

    def search(tile: pa.Table) -> pa.Table:
        return best_partners(tile.combine_chunks(), tile.column("source")[0].as_py(), k)

    more = tiles.groupBy("source", "x", "y").applyInArrow(search, "a string, b string, shared long")
    # Pairs found both ways share more than their sources with many links.
    both = found.select("a", "b", "shared").unionByName(more).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    both = both.join(one.drop("p"), "a").join(two.drop("q"), "b").withColumn("alike", alike)
    both = _top(both, "a", [F.desc("alike"), F.desc("b")], k).select("a", "b", "shared", "alike")

    names = classes.select(F.col("lead").alias("b"), "n", "names")
    partners = both.join(names, "b").select("a", "shared", "alike", F.explode("names").alias("related")).unionByName(
        names.select(F.col("b").alias("a"), F.col("n").alias("shared"), F.lit(1.0).alias("alike"), F.explode("names").alias("related")))
    partners = _top(partners, "a", [F.desc("alike"), F.desc("related")], k + 1)
    lists = partners.groupBy("a").agg(F.array_sort(F.collect_list(F.struct("place", "related", "shared", "alike"))).alias("partners"))
    pages = sets.select("page", "class").join(classes.select("class", F.col("lead").alias("a")), "class").join(lists, "a")
    others = F.slice(F.filter("partners", lambda p: p["related"] != F.col("page")), 1, k)
    return pages.select("page", F.posexplode(others).alias("at", "partner")).select(
        "page", (F.col("at") + 1).alias("position"), "partner.related", "partner.shared", F.col("partner.alike").alias("similarity"))

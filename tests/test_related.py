"""Related pages against direct comparison of all in-link sets."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.related import related_pages
from tessera.plans import links


def by_definition(edges, k=10):
    sets = {}
    for src, dst in edges:
        sets.setdefault(dst, set()).add(src)
    found = {}
    for a, own in sets.items():
        near = [(len(own & other) / len(own | other), b, len(own & other)) for b, other in sets.items() if b != a and own & other]
        for place, (alike, b, shared) in enumerate(sorted(near, key=lambda x: (x[0], x[1].encode()), reverse=True)[:k], 1):
            found[a, place] = (b, shared, alike)
    return found


def collected(frame):
    rows = frame.collect()
    found = {(r["page"], r["position"]): (r["related"], r["shared"], r["similarity"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("links_to_join", [3, 20, 1000])
def test_related_pages_equal_the_definition(spark, scratch, links_to_join):
    rng = random.Random(links_to_join)
    names = [f"{c}{i}" for i in range(40) for c in ("é", "Z", "a", "ﬀ", "😀")]
    edges = [(f"s{rng.randint(0, 60)}", rng.choice(names[:150])) for _ in range(900)]
    edges += [("hub", x) for x in names] + [("hub2", x) for x in names[50:]] + edges[:50] + [("a1", "a1"), ("alone", "lonely")]
    table = spark.createDataFrame(edges, "src string, dst string")
    assert collected(related_pages(table, f"{scratch}/t", links_to_join=links_to_join, side=40)) == by_definition(edges)


def test_related_pages_of_the_dump(spark, tiny):
    edges = [tuple(r) for r in links.link_edges(spark, tiny).collect()]
    found = links.related_pages(spark, tiny)
    assert found.columns == ["page", "position", "related", "shared", "similarity"]
    assert collected(found) == by_definition(edges)


def test_a_page_with_very_many_links_pairs_nothing_but_its_best(spark, scratch):
    hub = spark.range(100_000).select(F.lit("hub").alias("src"), F.format_string("page%06d", "id").alias("dst"))
    some = spark.range(3000).select(F.format_string("s%d", F.col("id") % 700).alias("src"), F.format_string("page%06d", F.col("id") % 2900).alias("dst"))
    found = related_pages(hub.unionByName(some), f"{scratch}/t")
    assert found.groupBy("page").count().agg(F.count("*"), F.min("count"), F.max("count")).first() == (100_000, 10, 10)
    # Pages linked from the hub alone are alike in full; the last names come first.
    assert [r["related"] for r in found.where("page = 'page050000'").orderBy("position").collect()] == [f"page{i:06d}" for i in range(99_999, 99_989, -1)]
    pairs = spark.read.parquet(f"{scratch}/t/joined").count()
    assert pairs <= 10 * 3000


def test_related_pages_without_links(spark, scratch):
    assert related_pages(spark.createDataFrame([], "src string, dst string"), f"{scratch}/t").count() == 0

"""Exact sums: doubles in any order, and decimal numbers of any length."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from tessera.operators import graph, weather


def test_ranks_do_not_depend_on_partitions(spark):
    rng = random.Random(3)
    edges = [(f"p{rng.randint(0, 80)}", f"p{int(120 * rng.random() ** 2)}") for _ in range(900)]
    pages = spark.createDataFrame([(f"p{i}",) for i in range(121)], "page string")
    found = []
    for parts in ("1", "7", "200"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        rng.shuffle(edges)
        table = spark.createDataFrame(edges, "src string, dst string").repartition(int(parts))
        vertices = graph.vertex_degrees(pages, table)
        found.append([{r["page"]: r["rank"] for r in ranks.collect()} for ranks in (
            graph.pagerank(vertices, table, iterations=3), graph.pagerank_leaky(vertices, table, 121, iterations=3))])
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_report_of_numbers_of_any_length(spark):
    rng = random.Random(5)
    years = {1990: ["9" * 40, "1"], 1991: ["0.00499" + "9" * 30], 1992: ["0.005"], 1993: ["-0.001"], 1994: ["9" * 38] * 2, 1995: ["-0.0"], 1996: ["1", "0.01"]}
    years |= {y: [f"{rng.choice(['', '-'])}{rng.randint(0, 10**rng.randint(0, 45))}{rng.choice(['', '.5', '.' + str(rng.randint(0, 10**25))])}" for _ in range(9)] for y in range(1997, 2015)}
    rows = [("S", f"{year}0101", element, v) for year, values in years.items() for v in values for element in ("TMIN", "TMAX")]
    table = spark.createDataFrame(rows, "station_id string, obs_date string, element string, value string").withColumn("src_file", F.lit("f"))
    context, shown = Context(prec=200), []
    for year, values in years.items():
        total = sum((Fraction(v) for v in values), Fraction(0)) / len(values)
        mean = context.divide(Decimal(total.numerator), Decimal(total.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP, context)
        text = f"{'-' * (total < 0)}{mean.copy_abs():f}"
        shown.append(f"({year},{text}, {text})")
    assert weather.series_report(table).first()["line"] == f"S [{', '.join(shown)}]"

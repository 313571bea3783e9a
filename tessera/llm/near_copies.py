"""Near copies of documents, found by order MinHash and verified by alignment.

A text is the sequence of its five-word shingles, each labelled with how often it occurred before. A sketch keeps the
two shingles that are smallest under a random order, in the order of the text, so equal sketches speak
for a small edit distance and not only for common content. Texts that agree in one band of sketches are candidates.

Two texts are near copies if an alignment of their shingle sequences matches at least the share ``least`` of all their
shingles. One minus this share is a metric. Each shingle occurs once in a labelled sequence, so the
best alignment is the longest run of matches that rises in both texts, taken within the band of diagonals that the share allows.

Equal texts share one node from the start. In every bucket the members are first aligned with two of its texts: the most central one,
which shares most buckets with others, and one drawn by hash, another one in each bucket. This joins most copies with few
alignments. Then all members of a bucket that are still in different groups are compared with each other. Lengths and parities
of shingle counts bound how much two texts can share, so only pairs that may be near copies are aligned.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import arrow_schema, joined, mix, small, texts
from tessera.llm.language_model import word_keys
from tessera.session import work_dir

WORDS = 5
BANDS, SKETCHES = 50, 4
_ROWS = 2_000_000  # numbers that are compared at once while sketching a long text
_PARITIES = 2048
_SIDE = 1000  # members of a large bucket that meet as many others in one task, about


def shingles(text: str) -> np.ndarray:
    """Labelled keys of all five-word shingles; a shorter text is one shingle, one without words has none."""
    words = word_keys(text)[:-1]
    if not len(words):
        return words
    size = min(WORDS, len(words))
    keys = words[: len(words) - size + 1]
    for i in range(1, size):
        keys = joined(keys, words[i : len(words) - size + 1 + i])
    order = np.argsort(keys, kind="stable")
    same = np.append(False, keys[order][1:] == keys[order][:-1])
    if same.any():
        place = np.arange(len(keys))
        before = np.empty(len(keys), np.uint64)
        before[order] = place - np.maximum.accumulate(np.where(same, 0, place))
        keys = np.where(before > 0, joined(keys, before), keys)
    return keys


def node_key(keys: np.ndarray) -> int:
    """One key for a whole shingle sequence."""
    spread = mix(keys + np.arange(1, len(keys) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return int(mix(spread.sum(keepdims=True, dtype=np.uint64))[0].astype(np.int64))


def band_keys(keys: np.ndarray) -> np.ndarray:
    """One key for each band of order sketches."""
    factors = np.random.default_rng(17).integers(0, 2**63, BANDS * SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)
    found = []
    step = max(1, _ROWS // len(keys))
    for start in range(0, len(factors), step):
        ranks = keys * factors[start : start + step, None]
        row = np.arange(len(ranks))
        first = ranks.argmin(axis=1)
        ranks[row, first] = np.iinfo(np.uint64).max
        second = ranks.argmin(axis=1)
        found.append(joined(keys[np.minimum(first, second)], keys[np.maximum(first, second)]))
    sketches = np.concatenate(found).reshape(BANDS, SKETCHES)
    out = np.arange(BANDS, dtype=np.uint64)
    for column in sketches.T:
        out = joined(out, column)
    return out.astype(np.int64)


def similarity(left: np.ndarray, right: np.ndarray, least: float) -> float:
    """Share of matched shingles in the best alignment; 0 where it cannot reach ``least``."""
    together = len(left) + len(right)
    enough = least * together / (1 + least)
    if min(len(left), len(right)) < enough - 1e-9:
        return 0.0
    _, a, b = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(a - b) <= together - 2 * enough  # further off, too many shingles would stay unmatched
    a, b = a[near], b[near]
    if len(a) < enough - 1e-9:
        return 0.0
    b = b[np.argsort(a)]
    matched = len(b)
    if (np.diff(b) < 0).any():
        ends: list[int] = []
        for x in b.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        matched = len(ends)
    share = matched / (together - matched)
    return share if share >= least - 1e-12 else 0.0


def parities(keys: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls into each of many cells; two texts differ in no more cells than in shingles."""
    cells = (mix(keys) % np.uint64(_PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=_PARITIES) & 1).tobytes()


def may_be_near(rows: pa.Table, least: float) -> pa.RecordBatch:
    """Pairs ``(a, b)`` of nodes in one tile but different groups that their lengths and parities do not rule out.

    Rows are sorted by tile and length. In a tile of two sides, only members of different sides are paired.
    """
    tile, size, node, group, side, sides = (rows.column(c).to_numpy() for c in ("tile", "size", "node", "group", "side", "sides"))
    cells = np.frombuffer(b"".join(rows.column("parities").to_pylist()), np.uint64).reshape(len(tile), -1)
    end, at, step, found = np.searchsorted(tile, tile, "right"), np.arange(len(tile)), 0, [np.zeros((2, 0), np.int64)]
    while len(at):
        step += 1
        at = at[at + step < end[at]]
        together = size[at] + size[at + step]
        near = size[at] >= least * together / (1 + least) - 1e-9
        at, together = at[near], together[near]  # what comes later in the tile is longer still
        apart = (group[at] != group[at + step]) & ((sides[at] == 1) | (side[at] != side[at + step]))
        a, together = at[apart], together[apart]
        differ = np.bitwise_count(cells[a] ^ cells[a + step]).sum(axis=1, dtype=np.int64)
        a = a[differ <= together - 2 * least * together / (1 + least) + 1e-6]
        found.append(np.sort([node[a], node[a + step]], axis=0))
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node is connected with: ``(node, group)``.

    Links are rewired until each leads straight to the smallest node of its group; every round is a stored table.
    """
    spark, edges, turn, before = links.sparkSession, links.select("a", "b").where("a <> b"), 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large.write.parquet(f"{folder}/large-{turn}")
        large = spark.read.parquet(f"{folder}/large-{turn}")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        near.where("a <> b").distinct().write.parquet(f"{folder}/small-{turn}")
        edges = spark.read.parquet(f"{folder}/small-{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            groups = edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
            return groups.unionByName(groups.select(F.col("group").alias("node"), "group").distinct())
        before, turn = state, turn + 1


def near_copy_groups(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: ``(key, group, copies)``, one row for each input row.

    ``group`` is the smallest key among the documents connected through near copies, ``copies`` their number. Texts
    without words, null ones too, are no copies of each other; each is a group of its own. Keys must be
    integers; rows without a key get the group of their text.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near_copies")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = arrow_schema("key long, node long, bands array<long>")

    def sign(batches):
        for batch in small(batches):
            out = []
            for k, x in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                own = shingles(x)
                out.append({"key": k, "node": node_key(own) if len(own) else None, "bands": band_keys(own) if len(own) else None})
            yield pa.RecordBatch.from_pylist(out, schema=signed)

    nodes = stored(rows.mapInArrow(sign, "key long, node long, bands array<long>"), "nodes")
    members = nodes.where("node IS NOT NULL").select("node", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "members")
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = members.join(central, "node").groupBy("bucket").agg(
        F.array_distinct(F.array(F.max(F.struct("weight", "node"))["node"], F.min(F.struct(F.xxhash64("bucket", "node"), "node"))["node"])).alias("hubs"))

    sequence_columns = "node long, size long, parities binary, shingles binary"
    sequence = arrow_schema(sequence_columns)

    def sequences(batches):
        for batch in small(batches):
            own = [shingles(x) for x in texts(batch.column(1))]
            yield pa.RecordBatch.from_pylist([{"node": node_key(s), "size": len(s), "parities": parities(s), "shingles": s.tobytes()} for s in own if len(s)], schema=sequence)

    speakers = nodes.groupBy("node").agg(F.min("key").alias("key")).join(members.select("node").distinct(), "node").select("key")
    aligned = stored(rows.join(speakers.distinct(), "key").mapInArrow(sequences, sequence_columns).dropDuplicates(["node"]), "sequences")

    def verify(batches):
        for batch in small(batches, 200):
            keep = [similarity(*(np.frombuffer(x, np.uint64) for x in pair), least) > 0
                    for pair in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def near(pairs: DataFrame, name: str) -> DataFrame:
        left = aligned.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
        right = aligned.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
        return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(verify, "a long, b long"), name)

    def compare(batches):
        held = []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            tile = rows.column("tile").to_numpy()
            full = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            if full:
                yield may_be_near(rows.slice(0, full), least)
            held = rows.slice(full).to_batches()
        if held:
            yield may_be_near(pa.Table.from_batches(held), least)

    pairs = members.join(hubs, "bucket").select("node", F.explode("hubs").alias("hub")).where("hub <> node")
    links = near(pairs.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(), "hub_links")
    groups = connected(links, f"{folder}/first")

    placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("group", "node").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(F.count(F.lit(1)) / _SIDE).alias("parts"))
    placed = placed.join(mixed.where("low <> high").select("bucket", "parts"), "bucket").withColumn("side", F.pmod(F.xxhash64("node"), "parts"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tiles = met.select(
        F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("tile"), "node", "group", "side",
        F.when(F.col("side") == F.col("other"), 1).otherwise(2).alias("sides"))
    tiles = tiles.join(aligned.select("node", "size", "parities"), "node").repartition("tile").sortWithinPartitions("tile", "size")
    more = near(stored(tiles.mapInArrow(compare, "a long, b long").distinct(), "open_pairs"), "open_links")
    if more.head(1):
        groups = connected(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(more), f"{folder}/all")

    named = nodes.select("key", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    classes = named.where("node IS NOT NULL").groupBy("group").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    return named.join(classes, "group", "left").select(
        F.col("key").alias(key), F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("first")).alias("group"), F.coalesce("copies", F.lit(1)).alias("copies"))

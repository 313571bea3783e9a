"""Periodic runs of words, found by internal pattern matching.

The words of several documents are joined to one sequence and its suffix array is built by doubling. For every dyadic length
the sequence is cut into blocks, and a block asks where it occurs again in the neighbouring windows: a wavelet tree over the
suffix array counts and selects the positions of a suffix range that follow a given one. Occurrences in
a window no longer than the block form an arithmetic progression. Their distances from the block are the candidate periods; the
ranks of all dyadic lengths tell how far each period reaches to both sides.

A run of period ``q`` repeats at least ``max(q, LEAST - q)`` words at distance ``q``, so it holds a whole block of the length
whose windows reach to that distance, and no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import arrow_schema, with_columns_of

#: Words of the shortest run.
LEAST = 12
RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"
_CHUNK_BYTES = 3_000_000


class Suffixes:
    """Suffix array of a sequence whose last element is unique, with the ranks of all dyadic lengths."""

    def __init__(self, sequence: np.ndarray):
        self.order = np.argsort(sequence, kind="stable")
        self.ranks: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []  # for each rank of a length, where its range of the suffix array ends
        slots, keys, rank = np.arange(len(sequence)), sequence[self.order], np.zeros(len(sequence), np.int64)
        end = np.arange(1, len(sequence) + 1)
        while True:
            first = np.append(True, keys[1:] != keys[:-1])
            starts = np.flatnonzero(first)
            sizes = np.diff(np.append(starts, len(slots)))
            rank, end = rank.copy(), end.copy()
            rank[self.order[slots]] = np.repeat(slots[starts], sizes)
            end[slots[starts]] = slots[starts] + sizes
            self.ranks.append(rank)
            self.ends.append(end)
            slots = slots[np.repeat(sizes > 1, sizes)]
            if not len(slots):
                return
            members = self.order[slots]
            keys = (rank[members] << 32) + rank[members + (1 << (len(self.ranks) - 1))]
            sort = np.argsort(keys, kind="stable")
            self.order[slots], keys = members[sort], keys[sort]

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many elements from two positions on are equal."""
        found = np.zeros(len(left), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[level]
            found += (rank[left + found] == rank[right + found]).astype(np.int64) << level
        return found

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many elements before two positions are equal; ``left`` comes first."""
        found = np.zeros(len(left), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            by, rank = found + (1 << level), self.ranks[level]
            same = (by <= left) & (rank[np.maximum(left - by, 0)] == rank[np.maximum(right - by, 0)])
            found += same.astype(np.int64) << level
        return found


class WaveletTree:
    """Counts and selects values within ranges of an array, one bit of the values at a time."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, np.append(0, np.cumsum(~ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are below its limit."""
        found = np.where(limit >> (self.levels[0][0] + 1) > 0, high - low, 0)
        high = np.where(found > 0, low, high)
        for bit, zeros in self.levels:
            one, a, b = (limit >> bit) & 1 == 1, zeros[low], zeros[high]
            found = found + np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def select(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value that has ``place`` smaller ones in its range."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = place >= b - a
            found += one.astype(np.int64) << bit
            place = place - np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def find_runs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all maximal runs, by start and period.

    The last element must be unique; runs do not reach past unique elements.
    """
    suffixes = Suffixes(sequence)
    tree, found = WaveletTree(suffixes.order), [np.zeros((2, 0), np.int64)]
    for level in range(1, len(suffixes.ranks)):
        size = 1 << level
        block = np.arange(0, len(sequence), size)
        low = suffixes.ranks[level][block]
        high = suffixes.ends[level][low]
        again = high - low > 1
        block, low, high = block[again], low[again], high[again]
        # Distances 1 to 6 for blocks of two, 7 to 14 for four, 15 to 30 for eight and so on.
        for window in range(1, 7, 2) if size == 2 else (2 * size - 1, 3 * size - 1):
            before = tree.below(low, high, block + window)
            count = tree.below(low, high, block + window + size) - before
            some = np.flatnonzero(count)
            at, n, place, a, b = block[some], count[some], before[some], low[some], high[some]
            first = tree.select(a, b, place)
            step = np.zeros(len(some), np.int64)
            more = np.flatnonzero(n > 1)
            step[more] = tree.select(a[more], b[more], place[more] + 1) - first[more]
            # If block and occurrences lie in one run of a shorter period, their distances are multiples of that.
            many = np.flatnonzero(n > 2)
            reach = first[many] + (n[many] - 1) * step[many] + size - at[many] - step[many]
            n[many[suffixes.common_after(at[many], at[many] + step[many]) >= reach]] = 0
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found.append(np.array([np.repeat(at, n), np.repeat(first - at, n) + inner * np.repeat(step, n)]))
    at, period = np.concatenate(found, axis=1)
    start = at - suffixes.common_before(at, at + period)
    length = at + period + suffixes.common_after(at, at + period) - start
    good = length >= np.maximum(LEAST, 2 * period)
    start, length, period = start[good], length[good], period[good]
    order = np.lexsort((period, length, start))  # the same stretch has its smallest period first
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _may_repeat(sequence: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks of the texts that hold some ``LEAST / 2`` words in a row twice; all others have no run."""
    keys = text.astype(np.uint64)
    n = len(sequence) - LEAST // 2 + 1
    keys = keys[: max(n, 0)]
    for i in range(LEAST // 2 if n > 0 else 0):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + sequence[i : i + n].astype(np.uint64)
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    found = np.zeros(text.max(initial=-1) + 1, bool)
    found[text[order[same]]] = True
    return found


def runs_of_texts(rows: list[bytes]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[bytes]]:
    """Words of each text, number of the text and start, length and period of all runs, and each text's words without the repeats."""
    words = [x.split() for x in rows]
    sizes = np.array([len(x) for x in words], np.int64)
    names = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
    # One unique element after each text.
    last = np.cumsum(sizes + 1) - 1
    sequence = np.full(int(sizes.sum()) + len(rows), -1, np.int64)
    sequence[last] = len(names.dictionary) + np.arange(len(rows))
    sequence[sequence < 0] = names.indices.to_numpy()
    text = np.repeat(np.arange(len(rows)), sizes + 1)
    chosen = np.flatnonzero(_may_repeat(sequence, text)[text])
    if not len(chosen):
        return sizes, (np.zeros(0, np.int64),) * 4, [b" ".join(x) for x in words]
    start, length, period = find_runs(sequence[chosen])
    again = np.cumsum(np.bincount(start + period, minlength=len(chosen) + 1) - np.bincount(start + length, minlength=len(chosen) + 1))[:-1] > 0
    gone, at, place = chosen[again], chosen[start], last - sizes
    kept = words.copy()
    for own, drop in zip(np.unique(text[gone]).tolist(), np.split(gone, np.flatnonzero(np.diff(text[gone])) + 1)):
        stays = np.ones(sizes[own], bool)
        stays[drop - place[own]] = False
        kept[own] = [words[own][i] for i in np.flatnonzero(stays).tolist()]
    return sizes, (text[at], at - place[text[at]], length, period), [b" ".join(x) for x in kept]


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Short batches with about ``_CHUNK_BYTES`` of text each, or a single longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // _CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of every text: ``(key, n_words, runs, collapsed)``, one row for each input row.

    Words are what ASCII white space separates, numbered from 0. A run is a longest possible stretch of at least ``LEAST`` words
    that repeats with its smallest period at least twice; ``runs`` lists start, length and period, by start and then
    period. ``collapsed`` is the text without the words that follow the first period of any run, joined by single
    spaces. A null text counts as empty. The key may have any type. A text is handled whole in one task, which takes
    about 500 bytes for each of its words.
    """
    rows = docs.select(F.col(key), F.encode(F.col(text).cast("string"), "utf-8").alias("text"))
    schema = with_columns_of(rows, key, f"n_words long, {RUNS}, collapsed string")
    kind = arrow_schema(RUNS).field(0).type

    def find(batches):
        for batch in batches:
            for part in _chunks(batch) if len(batch) else ():
                sizes, (own, start, length, period), kept = runs_of_texts([x or b"" for x in part.column(1).to_pylist()])
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(kind.value_type))
                offsets = np.searchsorted(own, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), runs, type=kind), pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    return rows.mapInArrow(find, schema)


def run_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs, the longest run and digests of what :func:`periodic_runs` gives."""
    def lines(runs: Column) -> Column:
        return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")

    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    rows = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return rows.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(lines(F.col("runs")).cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

"""Passages that occur more than once in a corpus, found by bucket refinement.

As in suffix sorting by bucket pointers, text positions lie in buckets of equal q-grams, and buckets are refined by
the bucket identifiers of later offsets, each round reusing the last one's identifiers:
1, 2, 4, ... bytes up to more than half the passage, and at last the full passage length. Identifiers are hashes, so equal strings get equal ones
in every task without a global sort.

Only positions that can still repeat are compared across the corpus. Every window of the passage length names as its
anchor the smallest 64-byte identifier within it, so equal windows have equal anchors. Neighbouring
windows with one anchor form a segment. If a segment occurs twice, all of its windows repeat; if its
anchor occurs once, they can only repeat within the segment, as in periodic text. Only in segments that do so, or whose
anchor occurs elsewhere too, are windows compared one by one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import arrow_schema, joined, mix, pack, unpack
from tessera.llm.exchange import answered, count_keys, store_blocks
from tessera.session import work_dir

Q = 64
BLOCK_CHARS = 8_000_000
_ANCHOR, _SEGMENT = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def refine(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers after sorting by those of a later offset too."""
    return (buckets ^ (buckets >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + later


def window_buckets(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start, the identifier of its window of ``length`` bytes, and the window's anchor."""
    byte = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
    buckets, depth = byte[data], 1
    while 2 * depth <= length:  # so that two buckets cover the whole window
        buckets, depth = refine(buckets[:-depth], buckets[depth:]), 2 * depth
        if depth == Q:
            anchors = mix(buckets)
    windows = mix(refine(buckets[: len(data) - length + 1], buckets[length - depth :]))
    reach, span = 1, length - Q + 1
    while 2 * reach <= span:
        anchors, reach = np.minimum(anchors[:-reach], anchors[reach:]), 2 * reach
    return windows, np.minimum(anchors[: len(windows)], anchors[span - reach :])


def segments(windows: np.ndarray, anchors: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of runs of at most ``longest`` windows with one anchor (and the end), keys of the anchors, and keys of the
    runs' whole content. The first and the last window of a run touch or overlap, so with their distance they stand for it."""
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    cuts = -(-np.diff(np.append(starts, len(anchors))) // longest)
    inner = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.append(np.repeat(starts, cuts) + inner * longest, len(anchors))
    first, last = windows[starts[:-1]], windows[starts[1:] - 1]
    return starts, mix(anchors[starts[:-1]] ^ _ANCHOR), joined(first, last + np.diff(starts).astype(np.uint64)) ^ _SEGMENT


def repeats_inside(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each segment holds the same window twice."""
    found = np.zeros(len(starts) - 1, bool)
    every = np.sort(windows)
    if (every[1:] == every[:-1]).any():
        segment = np.repeat(np.arange(len(found)), np.diff(starts))
        order = np.lexsort((windows, segment))
        windows, segment = windows[order], segment[order]
        found[segment[1:][(windows[1:] == windows[:-1]) & (segment[1:] == segment[:-1])]] = True
    return found


class _Block:
    """The documents of a stored block with their windows and segments."""

    def __init__(self, row: dict, length: int):
        self.keys, self.ends = row["keys"], np.cumsum([0, *row["sizes"]])
        self.data, self.length, parts = unpack(row["data"], np.uint8), length, []
        for a, b in zip(self.ends[:-1], self.ends[1:]):
            if b - a >= length:
                windows, anchors = window_buckets(self.data[a:b], length)
                starts, anchor, content = segments(windows, anchors, length - Q + 1)
                parts.append((windows, a + starts[:-1], np.diff(starts), anchor, content, repeats_inside(windows, starts)))
        empty = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, bool))
        self.windows, self.start, self.count, self.anchor, self.content, self.inside = (np.concatenate(x) for x in zip(empty, *parts))

    def segment_keys(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(np.concatenate([self.anchor, self.content]), return_counts=True)
        return keys, counts[:, None]

    def _totals(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each segment's anchor and content occur, and whether this block speaks for the content."""
        keys, _ = self.segment_keys()
        content = totals[np.searchsorted(keys, self.content)]
        return totals[np.searchsorted(keys, self.anchor), 0], content[:, 0], content[:, 1] > 0

    def _windows_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all windows of the chosen segments, and their starts in the data."""
        count = self.count[chosen]
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first = (np.cumsum(self.count) - self.count)[chosen]
        return self.windows[np.repeat(first, count) + inner], np.repeat(self.start[chosen], count) + inner

    def open_windows(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows to compare: of segments that occur once while their anchor occurs elsewhere too or a window repeats inside."""
        anchor, content, _ = self._totals(totals)
        return self._windows_of(np.flatnonzero((content == 1) & ((anchor > 1) | self.inside)))

    def window_keys(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of the windows to compare and of those that they may equal in repeated segments."""
        anchor, content, speaks = self._totals(totals)
        repeated, _ = self._windows_of(np.flatnonzero((content > 1) & (anchor > content) & speaks))
        return np.unique(np.concatenate([self.open_windows(totals)[0], repeated, repeated]), return_counts=True)

    def removed(self, totals: np.ndarray, window_totals: np.ndarray) -> np.ndarray:
        """Marks of the bytes that repeated windows cover."""
        _, content, _ = self._totals(totals)
        whole = content > 1
        keys, start = self.open_windows(totals)
        again = start[window_totals[np.searchsorted(self.window_keys(totals)[0], keys), 0] > 1]
        starts = np.concatenate([self.start[whole], again])
        ends = np.concatenate([self.start[whole] + self.count[whole] - 1, again]) + self.length
        size = len(self.data) + 1
        return np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0


def drop_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes starting at least twice in the corpus.

    Texts count as UTF-8 bytes and matches never cross documents; all copies go, the first one too. Returns
    ``(key, n_bytes, n_removed, n_spans, kept_sha256, kept)`` with the kept bytes, one row for each document. A null text
    counts as empty. Keys must be integers. A string that occurs once is taken for repeated with a
    chance below the number of compared strings over 2**64. ``length`` must be at least 64.
    """
    if length < Q:
        raise ValueError(f"length must be at least {Q}")

    def shape(keys: list, rows: list[str]) -> dict:
        data = [x.encode("utf-8", "surrogatepass") for x in rows]
        return {"keys": keys, "sizes": [len(x) for x in data], "data": pack(np.frombuffer(b"".join(data), np.uint8))}

    def window_keys(row: dict, totals: list[np.ndarray]):
        own, counts = _Block(row, length).window_keys(totals[0])
        yield pa.RecordBatch.from_pylist([{"block": row["block"], "own": pack(own), "n": len(own), "counts": pack(counts.astype(np.uint32))}])

    def finish(row: dict, totals: list[np.ndarray]):
        block, out = _Block(row, length), []
        gone = block.removed(*totals)
        for k, a, b in zip(block.keys, block.ends[:-1], block.ends[1:]):
            marks = gone[a:b]
            kept = block.data[a:b][~marks].tobytes()
            spans = int(marks[:1].sum() + (marks[1:] & ~marks[:-1]).sum())
            out.append({"key": k, "n_bytes": int(b - a), "n_removed": int(marks.sum()), "n_spans": spans,
                        "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
        yield pa.RecordBatch.from_pylist(out, schema=arrow)

    result = "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    arrow, folder = arrow_schema(result), work_dir(docs.sparkSession, "repeats")
    blocks = store_blocks(docs, f"{folder}/blocks", BLOCK_CHARS, shape, "keys array<long>, sizes array<long>, data binary", (key, text))
    n_segments = _total(blocks) * 4 // (length - Q + 2)
    path = f"{folder}/segments"
    count_keys(blocks, lambda row: _Block(row, length).segment_keys(), n_segments).write.parquet(path)
    settled = docs.sparkSession.read.parquet(path)
    path = f"{folder}/windows"
    answered(blocks, [(settled, 2)], window_keys, "block long, own binary, n long, counts binary").write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    n_windows = windows.selectExpr("coalesce(sum(n), 0)").first()[0]
    again = count_keys(windows, lambda row: (unpack(row["own"], np.uint64), unpack(row["counts"], np.uint32)[:, None]), n_windows)
    found = answered(blocks, [(settled, 2), (again, 2)], finish, result)
    return found.withColumnRenamed("key", key)


def _total(blocks: DataFrame) -> int:
    return blocks.selectExpr("coalesce(sum(aggregate(sizes, 0L, (a, b) -> a + b)), 0)").first()[0]

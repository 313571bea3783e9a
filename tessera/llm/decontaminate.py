"""Benchmark passages inside documents, found by the q-gram lemma.

Texts are compared by letters and digits in lower case, all else counting as
one space. A benchmark item is cut into overlapping pieces. If a piece occurs in a text with
at most ``k`` edits, the two share at least ``n + 1 - q (k + 1)`` of the piece's q-grams on
neighbouring diagonals. Shared q-grams are counted in overlapping bands of diagonals, and
bands that reach this bound are verified by aligning the piece within the band. Items too short for that are
searched as exact whole passages.

The benchmark is stored as files of a bounded size in the session's shared folder. A task
holds some of its texts at a time against one file after the other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import arrow_schema, create_file, letters, open_file, small, texts, with_columns_of, worker_cache
from tessera.session import work_dir

Q = 12
PIECE = 100
STEP = 50
#: Items shorter than this many characters are searched as exact whole passages.
LEAST = 40
#: Still shorter items, such as single words, are no evidence of a leak and are not searched.
SHORTEST = 10
_TEXTS_AT_ONCE = 64_000_000
#: Half the width of a band of diagonals; neighbouring bands overlap by as much.
BAND = 16
_K = np.uint64(0x9E3779B97F4A7C15)


def plain_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points for comparison, and their places in the text."""
    kept = worker_cache("plain")
    if "codes" not in kept:
        codes = np.full(0x110000, 32, np.uint32)
        for code in range(0x110000):
            if (char := chr(code)).isalnum():
                codes[code] = ord(char.lower()[0])
        kept["codes"] = codes
    codes = kept["codes"][letters(text)]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    places = np.flatnonzero(keep)
    return codes[places], places


def grams(codes: np.ndarray, size: int = Q) -> np.ndarray:
    """Keys of all grams of ``Q`` or 8 characters, doubled up from shorter ones."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    one = codes.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * _K + one[1:]
    four = (two[:-2] ^ (two[:-2] >> np.uint64(29))) * _K + two[2:]
    eight = (four[:-4] ^ (four[:-4] >> np.uint64(31))) * _K + four[4:]
    if size == 8:
        return eight
    return (eight[:-4] ^ (eight[:-4] >> np.uint64(30))) * _K + four[8:]


def edits_within(piece: np.ndarray, text: np.ndarray) -> int:
    """Fewest edits that turn the piece into some stretch of the text (a band of it)."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, code in enumerate(piece, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != code)]))
        row = np.minimum.accumulate(new - place) + place
    return int(row.min())


class PassageIndex:
    """The q-grams of benchmark items, cut into pieces."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.items, self.pieces, keys, piece, place = [], [], [], [], []
        short: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, text in items:
            codes, _ = plain_codes(text.strip())
            if len(codes):  # no more than one space stands at each end
                codes = codes[int(codes[0] == 32) : len(codes) - int(codes[-1] == 32)]
            if len(codes) < LEAST:
                if len(codes) >= SHORTEST:
                    short.setdefault(int(grams(codes[:8], 8)[0]), []).append((item, codes))
                continue
            for start in sorted({*range(0, max(1, len(codes) - PIECE), STEP), max(0, len(codes) - PIECE)}):
                part = codes[start : start + PIECE]
                own = grams(part)
                keys.append(own)
                piece.append(np.full(len(own), len(self.pieces)))
                place.append(np.arange(len(own)))
                self.items.append(item)
                self.pieces.append(part)
        sizes = np.array([len(p) for p in self.pieces], np.int64)
        self.budget = np.minimum((sizes * max_edits).astype(np.int64), sizes // Q - 1)
        self.least = sizes + 1 - Q * (self.budget + 1)
        keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.piece, self.place = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)[order] for x in (piece, place))
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self._slot(self.keys)] = True
        self.short, self.short_keys = short, np.sort(np.array([*short], np.uint64))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * _K) >> np.uint64(42)).astype(np.int64)

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item found: fewest edits of its pieces, and start and end of the searched bands in the text."""
        codes, places = plain_codes(text)
        return self._find_short(codes, places) | self._find_pieces(codes, places, len(text))

    def _find_short(self, codes: np.ndarray, places: np.ndarray) -> dict[int, tuple[int, int, int]]:
        if not len(self.short_keys):
            return {}
        own, found = grams(codes, 8), {}
        near = self.short_keys[np.minimum(np.searchsorted(self.short_keys, own), len(self.short_keys) - 1)]
        for at in np.flatnonzero(near == own).tolist():
            for item, part in self.short[int(own[at])]:
                end = at + len(part)
                whole = (at == 0 or codes[at - 1] == 32) and (end == len(codes) or codes[end : end + 1] == 32)
                if whole and item not in found and np.array_equal(codes[at:end], part):
                    found[item] = (0, int(places[at]), int(places[end - 1]) + 1)
        return found

    def _find_pieces(self, codes: np.ndarray, places: np.ndarray, length: int) -> dict[int, tuple[int, int, int]]:
        own = grams(codes)
        at = np.flatnonzero(self.filter[self._slot(own)])
        if not len(at):
            return {}
        low = np.searchsorted(self.keys, own[at])
        many = np.searchsorted(self.keys, own[at], "right") - low
        if not many.any():
            return {}
        at, entry = np.repeat(at, many), np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        piece, place = self.piece[entry], self.place[entry]
        band = (at - place) // BAND + 1  # diagonals from -PIECE on
        shift = PIECE // BAND + 2
        width = int(band.max()) + shift + 1  # numbers of bands in this text, so that any number of pieces fits a key
        keys = np.concatenate([(piece * width + band + shift + by) * 128 + place for by in (0, -1)])
        bands, counts = np.unique(np.unique(keys) // 128, return_counts=True)
        found: dict[int, tuple[int, int, int]] = {}
        enough = counts >= self.least[bands // width]
        for key in bands[enough].tolist():
            number, start = key // width, (key % width - shift - 1) * BAND
            part, budget = self.pieces[number], int(self.budget[number])
            first, last = max(0, start - budget), min(len(codes), start + 2 * BAND + len(part) + budget)
            region = codes[first:last]
            edits = 0 if region.tobytes().find(part.tobytes()) % 4 == 0 else edits_within(part, region)
            if edits <= budget:
                old = found.get(self.items[number], (edits, length, 0))
                found[self.items[number]] = (min(edits, old[0]), min(old[1], int(places[first])), max(old[2], int(places[last - 1]) + 1))
        return found


def store_items(benchmark: DataFrame, folder: str, most_chars: int, item: str = "item_id", text: str = "text") -> list[str]:
    """Write the benchmark's items to files of about ``most_chars`` characters in a shared folder and return their paths.

    Only the files that a finished task reports count, so what a lost task left behind is never read.
    """
    def write(batches):
        held, size = [], 0

        def close():
            name = f"items-{uuid.uuid4().hex}.json"
            with create_file(folder, name) as out:
                out.write(json.dumps(held).encode())
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

        for batch in small(batches):
            for number, x in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                held.append((number, x))
                size += len(x)
                if size >= most_chars:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    rows = benchmark.select(F.col(item).cast("long"), F.col(text).cast("string"))
    total = rows.select(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    written = rows.repartition(max(1, -(-total // most_chars))).mapInArrow(write, "path string")
    return sorted(r["path"] for r in written.collect())  # one short row for millions of characters


def mark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.05, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", most_chars: int = 4_000_000) -> DataFrame:
    """Benchmark items that occur in each document: ``(key, leaks array<struct<item, edits, start, end>>)``.

    A piece of ``PIECE`` characters (or a whole shorter item) with at most the share
    ``max_edits`` of edits makes a leak; ``start`` and ``end`` bound the searched region in the text. Items under ``LEAST``
    characters must occur exactly and as whole words, and items under ``SHORTEST`` are not searched. Rows that repeat an item
    number count as one item. Null texts count as empty; the key may have any type, a struct of the whole row too.
    """
    leak = "array<struct<item:bigint,edits:bigint,start:bigint,end:bigint>>"
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = with_columns_of(rows, key, f"leaks {leak}")
    lists = arrow_schema(f"leaks {leak}").field(0).type
    paths = store_items(benchmark, work_dir(docs.sparkSession, "benchmark"), most_chars, item, item_text)

    def index(path: str) -> PassageIndex:
        with open_file(path) as source:
            return PassageIndex([(number, x) for number, x in json.loads(source.read())], max_edits)

    def search(batches):
        only = index(paths[0]) if len(paths) == 1 else None
        for held in _several(batches):
            found: list[dict] = [{} for batch in held for _ in range(len(batch))]
            for path in paths:
                own = only or index(path)
                for before, x in zip(found, (x for batch in held for x in texts(batch.column(1)))):
                    for number, (edits, start, end) in own.find(x).items():
                        old = before.get(number, (edits, start, end))
                        before[number] = (min(edits, old[0]), min(start, old[1]), max(end, old[2]))
            at = 0
            for batch in held:
                leaks = [[dict(zip(("item", "edits", "start", "end"), (number, *where))) for number, where in sorted(x.items())] for x in found[at : at + len(batch)]]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(leaks, lists)], names=schema.names)
                at += len(batch)

    def _several(batches) -> Iterator[list[pa.RecordBatch]]:
        """Batches that are held against all files together: single ones if there is one file."""
        held, size = [], 0
        for batch in small(batches):
            held.append(batch)
            size += batch.nbytes if len(paths) > 1 else _TEXTS_AT_ONCE
            if size >= _TEXTS_AT_ONCE:
                yield held
                held, size = [], 0
        if held:
            yield held

    return rows.mapInArrow(search, schema)

"""Token ids of a corpus in files that give direct access to any token.

Ids are stored as directly addressable codes. Each id is cut into chunks of
eight bits: level 0 holds the lowest chunk of every id, level 1 the next chunk
of those ids that have one, and so on. A bitmap for each level marks the ids that go
on, and a rank directory counts the marks before every 512th entry, so the
place of an id's next chunk follows from one lookup and no block is decoded.

A file holds, after the magic bytes and a JSON header: document keys, the
documents' start positions, and for each level chunks, bitmap and directory.
"""

from __future__ import annotations

import json
import unicodedata
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import create_file, open_file, small, texts, worker_cache
from tessera.session import work_dir

MAGIC = b"DACS0001"
RANK_STEP = 512
#: A file is closed once it holds this many ids; the next one continues the order.
FILE_TOKENS = 16_000_000


class Codes:
    """An id sequence as directly addressable codes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int):
        self.levels, self.size = levels, size

    @classmethod
    def encode(cls, ids: np.ndarray) -> Codes:
        levels, rest, size = [], ids.astype(np.uint32), len(ids)
        while len(rest) or not levels:
            more = rest > 255
            bits = np.packbits(more, bitorder="little")
            ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64))]) if len(more) else np.zeros(1, np.int64)
            levels.append((rest.astype(np.uint8), bits, ranks.astype(np.int64)))
            rest = rest[more] >> np.uint32(8)
        return cls(levels, size)

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, at: int) -> int:
        block = at // RANK_STEP
        first = block * RANK_STEP
        return int(ranks[block]) + int(np.unpackbits(bits[first // 8 : -(-at // 8)], count=at - first, bitorder="little").sum())

    def __getitem__(self, at: int) -> int:
        """The id at one position."""
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << (8 * k)
            if not bits[at // 8] >> (at % 8) & 1:
                break
            at = self._rank(bits, ranks, at)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``."""
        out, own = np.zeros(end - start, np.uint32), None
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            part = chunks[start:end].astype(np.uint32) << np.uint32(8 * k)
            if own is None:
                out, own = part, np.arange(end - start)
            else:
                out[own] |= part
            first = start // 8
            more = np.unpackbits(bits[first : -(-end // 8)], count=end - first * 8, bitorder="little")[start - first * 8 :].astype(bool)
            own = own[more]
            if not len(own):
                break
            start = self._rank(bits, ranks, start)
            end = start + len(own)
        return out


def write_codes(out, keys: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> None:
    """Write documents (keys, start positions with the total at the end) and their ids to an open file."""
    arrays = [keys.astype(np.int64), starts.astype(np.int64), *(a for level in Codes.encode(ids).levels for a in level)]
    header = json.dumps({"tokens": len(ids), "arrays": [[a.dtype.str, len(a)] for a in arrays]}).encode()
    out.write(MAGIC + len(header).to_bytes(8, "little") + header)
    for a in arrays:
        out.write(a.tobytes())


def read_codes(data: bytes) -> tuple[np.ndarray, np.ndarray, Codes]:
    """Document keys, start positions and ids of a file's content, without copying the arrays."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token code file")
    at = len(MAGIC) + 8 + int.from_bytes(data[len(MAGIC) : len(MAGIC) + 8], "little")
    header, arrays = json.loads(bytes(data[len(MAGIC) + 8 : at])), []
    for kind, size in header["arrays"]:
        arrays.append(np.frombuffer(data, kind, size, at))
        at += arrays[-1].nbytes
    return arrays[0], arrays[1], Codes([tuple(arrays[i : i + 3]) for i in range(2, len(arrays), 3)], header["tokens"])


class WordEncoder:
    """Ids of whole texts for a tokenizer that never joins text across white space.

    A text's ids are those of its words in a row, so each different word is
    encoded once and remembered. Words of letters alone go straight to the
    tokenizer's model; the full tokenizer encodes all others. Texts holding control characters
    on which Python and the tokenizer disagree about white space are encoded whole.
    """

    #: The memory is emptied when it holds this many words.
    LIMIT = 500_000
    _PUNCTUATION = ".,!?;:*%$#&|"
    _ODD_SPACE = "\x1c\x1d\x1e\x1f"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(definition)
        self.model = self.full.model
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return np.array([t.id for t in self.model.tokenize(word.lower())], np.uint32).tobytes()
        return self._whole(word)

    def _new(self, word: str) -> bytes:
        stem = word.rstrip(self._PUNCTUATION)
        # Normalised and in lower case some letters end in a mark, which goes with the punctuation.
        if stem == word or not stem or not stem[-1].isalnum() or not unicodedata.normalize("NFC", stem[-1].lower())[-1].isalnum():
            return self._word(word)
        return b"".join(self.known.get(x) or self.known.setdefault(x, self._word(x)) for x in (stem, word[len(stem):]))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(c in text for c in self._ODD_SPACE):
            return self._whole(text)
        words, known = text.split(), self.known
        if len(known) > self.LIMIT:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._new(word)
        return b"".join([known[w] for w in words])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, add ``end_id`` after each, and write the ids in ascending key order.

    Returns the list of files ``(part, file, path, tokens)`` as a stored table;
    only listed files count, so what a lost or repeated task left behind is
    never read. A null text counts as empty and a null key sorts first (stored as the
    smallest integer). Rows with equal keys stay neighbours in any order.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = source.read()

    def write(batches):
        from pyspark import TaskContext

        cached = worker_cache("words")
        encoder = cached.get(tokenizer) or cached.setdefault(tokenizer, WordEncoder(definition))
        part, end = TaskContext.get().partitionId(), np.uint32(end_id).tobytes()
        keys, sizes, ids, files = [], [], [], 0

        def close():
            name = f"part-{part:06d}-{files:04d}-{uuid.uuid4().hex}.dac"
            every = np.frombuffer(b"".join(ids), np.uint32)
            with create_file(folder, name) as out:
                write_codes(out, np.array(keys, np.int64), np.concatenate([[0], np.cumsum(sizes)]), every)
            return pa.RecordBatch.from_pylist([{"part": part, "file": files, "path": f"{folder}/{name}", "tokens": len(every)}])

        held = 0
        for batch in small(batches):
            for k, x in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                own = encoder.encode(x) + end
                keys.append(np.iinfo(np.int64).min if k is None else k)
                sizes.append(len(own) // 4)
                ids.append(own)
                held += sizes[-1]
                if held >= FILE_TOKENS:
                    yield close()
                    keys, sizes, ids, files, held = [], [], [], files + 1, 0
        if keys:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    listed = f"{folder}/files.parquet"
    ordered.mapInArrow(write, "part long, file long, path string, tokens long").write.parquet(listed)
    return docs.sparkSession.read.parquet(listed)


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document from the files: ``(key, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it in the whole collection.
    """
    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with open_file(path) as source:
                    keys, starts, ids = read_codes(source.read())
                sums = [zlib.crc32(ids.slice(a, b).tobytes()) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(starts[:-1] + before), pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    found = placed.repartition(max(1, files.count())).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
    return found.select(F.when(F.col("key") != -(2**63), F.col("key")).alias(key), "start", "n_tokens", "ids_crc32")


def token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write a corpus as token files in the session's shared folder and describe each document from them."""
    return read_token_files(write_token_files(docs, work_dir(docs.sparkSession, "token_codes"), tokenizer, end_id))

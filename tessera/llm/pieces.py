"""SentencePiece models run by the ``tokenizers`` library.

The model file is read field by field; normaliser, white-space marker, scores or merges and byte
fallback are rebuilt from it. Pieces never join a character and the marker of the next word, so a
text is encoded word by word, each different word once. New words
are encoded in multithreaded batches and compared with the ``sentencepiece`` library.
"""

from __future__ import annotations

import gc
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import small, texts, with_columns_of, worker_cache

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def wire_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = {1: 8, 5: 4}.get(kind)
        if size is None:
            size = number()
        yield field, data[at : at + size]
        at += size


class PieceModel:
    """A SentencePiece model file and its ``tokenizers`` counterpart."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normaliser: dict = {}
        for field, value in wire_fields(data):
            if field == 1:
                own = dict(wire_fields(value))
                score = struct.unpack("<f", own[2])[0] if 2 in own else 0.0
                self.pieces.append((own[1].decode(), score, own.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(wire_fields(value))
            elif field == 3:
                normaliser = dict(wire_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.charsmap = normaliser.get(2, b"")
        self.dummy_prefix = bool(normaliser.get(3, 1))
        self.single_spaces = bool(normaliser.get(4, 1))
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        text = [p for p, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)]
        #: Whether words can be encoded one by one.
        self.by_word = not self.charsmap and not self.single_spaces and self.dummy_prefix and not any(
            MARK in p.lstrip(MARK) or ("\n" in p and p != "\n") for p in text)
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(self.pieces) if kind == BYTE}
        #: Bytes of every piece in a decoded text; control pieces leave nothing.
        self.plain = [
            bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
            else " ⁇ ".encode() if kind == UNKNOWN else p.replace(MARK, " ").encode()
            for p, _, kind in self.pieces
        ]

    def _scored(self) -> list[tuple[str, float]]:
        """Unigram pieces with their scores.

        Only normal and user-defined pieces may match a text. The others get a space in front, which no
        normalised text holds. User-defined pieces win over all splits of the same characters.
        """
        best = max((s for _, s, kind in self.pieces if kind == NORMAL), default=0.0)
        return [
            (p, s) if kind == NORMAL else (p, len(p.encode()) * best - 0.1) if kind == USER_DEFINED else (" " + p, 0.0)
            for p, s, kind in self.pieces
        ]

    def encode(self, tokenizer, batch: list[str]) -> list[list[int]]:
        """Ids of texts; characters that a unigram model doesn't know become the ids of their bytes."""
        if self.kind == BPE or not self.byte_fallback:
            return [e.ids for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        return [
            [j for i, token in zip(e.ids, e.tokens) for j in ([self.bytes[b] for b in token.encode()] if i == self.unknown else [i])]
            if self.unknown in e.ids else e.ids
            for e in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]

    def tokenizer(self, normalise: bool = True):
        """The model for whole texts, or without its normaliser for words that carry their marks."""
        from tokenizers import Tokenizer, decoders, models, normalizers

        vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        if self.kind == UNIGRAM:
            model = models.Unigram(self._scored(), self.unknown, False)
        else:
            usable = {p for p, _, kind in self.pieces if kind == NORMAL}
            merges = [
                (-score, vocabulary[p[:cut]], vocabulary[p[cut:]], (p[:cut], p[cut:]))
                for p, score, kind in self.pieces if kind == NORMAL
                for cut in range(1, len(p)) if p[:cut] in usable and p[cut:] in usable
            ]
            model = models.BPE(vocabulary, [m[3] for m in sorted(merges)], unk_token=self.pieces[self.unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        built = Tokenizer(model)
        if normalise:
            steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
            if self.single_spaces:
                steps += [normalizers.Replace(re_pattern(p), by) for p, by in ((r"\A +", ""), (rf"[ {MARK}]+\z", ""), (" {2,}", " "))]
            steps += [normalizers.Prepend(MARK)] if self.dummy_prefix else []
            built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)])
        return built


def re_pattern(pattern: str):
    from tokenizers import Regex

    return Regex(pattern)


class PieceEncoder:
    """Encodes and decodes texts, with every new word held against the reference library."""

    LIMIT = 150_000
    _WORDS = re.compile(r"\n| *[^ \n]+| +")

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = PieceModel(data)
        self.words, self.whole = self.model.tokenizer(normalise=False), self.model.tokenizer()
        self.reference = SentencePieceProcessor(model_proto=data)
        self.first = len(self.reference.encode("\n")) - 1  # pieces of the mark that begins a text
        self.known: dict[str, tuple[bytes, bool]] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember ids of words, and whether the reference library gives the same ones."""
        own = self.model.encode(self.words, [w.replace(" ", MARK) for w in words])
        # A text gets a mark in front; words that begin with a space bring it themselves.
        same = self.reference.encode([w[1:] if w[0] == " " else "\n" + w for w in words], num_threads=1)
        lone = [self.reference.piece_to_id(MARK)]  # of an empty text the library makes no piece at all
        for word, ids, expected in zip(words, own, same):
            self.known[word] = (array("i", ids).tobytes(), ids == (lone if word == " " else expected if word[0] == " " else expected[self.first + 1 :]))

    def encode(self, batch: list[str]) -> list[tuple[bytes, int]]:
        """For each text its ids as 32-bit integers, and how many of its words the reference library encodes differently."""
        if not self.model.by_word:
            own = self.model.encode(self.whole, batch)
            return [(np.array(a, np.int32).tobytes(), int(a != b)) for a, b in zip(own, self.reference.encode(batch, num_threads=1))]
        if len(self.known) > self.LIMIT:
            self.known.clear()
        words = [self._WORDS.findall(" " + x) if x else [] for x in batch]
        if new := list({w for own in words for w in own}.difference(self.known)):
            gc.disable()  # so many short lists would set off one search for cycles after another, and there are none
            try:
                self._learn(new)
            finally:
                gc.enable()
        known = self.known
        found = [[known[w] for w in own] for own in words]
        return [(b"".join([f[0] for f in own]), sum([not f[1] for f in own])) for own in found]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that the first mark stands for."""
        plain = self.model.plain
        text = b"".join(map(plain.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", batch_texts: int = 250) -> DataFrame:
    """Ids of every text and what they decode to: ``(key, ids array<int>, n_unlike, round_trip)``.

    ``n_unlike`` counts words for which the reference library has other ids, and ``round_trip`` tells whether
    decoding the ids gives the text again. A null text counts as empty and has no ids.
    """
    with open(model_path, "rb") as source:
        data = source.read()

    def encode(batches):
        kept = worker_cache("pieces")
        encoder = kept.get(model_path) or kept.setdefault(model_path, PieceEncoder(data))
        for batch in small(batches, batch_texts):
            rows = texts(batch.column(1))
            found = encoder.encode(rows)
            values = np.frombuffer(b"".join([ids for ids, _ in found]), np.int32)
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)])
            lists = values.tolist()
            same = [encoder.decode(lists[a:b]) == x for a, b, x in zip(ends[:-1], ends[1:], rows)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                pa.array([n for _, n in found], pa.int32()), pa.array(same),
            ], names=[key, "ids", "n_unlike", "round_trip"])

    plain = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(encode, with_columns_of(plain, key, "ids array<int>, n_unlike int, round_trip boolean"))

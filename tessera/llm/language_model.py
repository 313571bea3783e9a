"""Word bigram model with deleted interpolation, learned from and applied to a whole corpus.

The probability of a word after another mixes three estimates: the share of the word among all that followed the
context, its share among all words, and the same value for every word. The mixture weights depend on how often the context
was seen: contexts fall into buckets of doubling frequency, and expectation-maximisation finds each bucket's
weights on texts whose counts were left out.

Words are hashed to 64 bits. Documents are stored as blocks of word numbers, which ask for the corpus-wide counts of
their words and word pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import arrow_schema, joined, mix, pack, unpack, worker_cache
from tessera.llm.exchange import answered, count_keys, store_blocks
from tessera.session import work_dir

BLOCK_CHARS = 10_000_000
LEARN, WEIGH, SCORE = "learn", "weigh", "score"
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_BASE = 0x2545F4914F6CDD1B
_CELLS = 64  # of the grid on which the mixture weights are found: two for each doubling


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    kept = worker_cache("powers")
    if len(kept.get("up", ())) <= size:
        size = max(4096, 2 * size)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            kept[name] = np.cumprod(factors)
    return kept["up"], kept["down"]


def word_keys(text: str) -> np.ndarray:
    """Keys of the words of a text, A to Z taken as lower case, and of its end."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    word = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(codes))
    letter = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64) if "letter" not in (kept := worker_cache("powers")) else kept["letter"]
    kept["letter"] = letter
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letter[codes] * up[: len(codes)])])
    return np.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), END)


def _shape(keys: list, rows: list[str]) -> dict:
    words = [word_keys(x) for x in rows]
    every, place, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order), dtype=np.uint32)  # frequent words get small numbers, which pack well
    return {"keys": keys, "sizes": [len(w) for w in words], "tokens": len(place), "words": pack(every[order]), "text": pack(number[place])}


class _Block:
    def __init__(self, row: dict):
        self.keys, self.fold = row["keys"], row["fold"]
        self.starts = np.cumsum([0, *row["sizes"]])[:-1]
        self.words = unpack(row["words"], np.uint64)[unpack(row["text"], np.uint32)]
        self.contexts = np.concatenate([[START], self.words[:-1]])
        self.contexts[self.starts] = START

    def _ask(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, counts = np.unique(keys, return_counts=True)
        return own, counts[:, None] * np.array([self.fold == LEARN, self.fold == WEIGH])

    def ask_words(self) -> tuple[np.ndarray, np.ndarray]:
        return self._ask(np.concatenate([self.words, np.full(len(self.starts), START)]))

    def ask_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return self._ask(joined(self.contexts, self.words))

    def counts(self, totals: list[np.ndarray], folds: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word in the chosen folds: counts of its pair, its context and itself."""
        words, pairs = (t[:, folds].sum(axis=1) for t in totals)
        keys = np.unique(np.append(self.words, START))
        own, context = np.searchsorted(keys, self.words), np.searchsorted(keys, self.contexts)
        _, pair = np.unique(joined(self.contexts, self.words), return_inverse=True)
        return pairs[pair].astype(np.float64), words[context].astype(np.float64), words[own].astype(np.float64)


def bucket(contexts: np.ndarray) -> np.ndarray:
    """Frequency bucket of contexts: 0 for unseen ones, then one for each doubling."""
    return np.frexp(contexts)[1]


def fit_weights(cells: list[tuple[int, float, float, float]], least: float, rounds: int = 100) -> np.ndarray:
    """Mixture weights ``[bucket, (pair, word, any)]`` by expectation-maximisation.

    ``cells`` lists bucket, both shares and how many left-out words had them. The last weight never falls to zero,
    so that every text has a probability; buckets without left-out words take the weights of the bucket below.
    """
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    table = np.array(cells, np.float64).reshape(-1, 4)
    for b in range(65):
        own = table[table[:, 0] == b]
        if not len(own):
            weights[b] = weights[b - 1] if b > 1 else weights[b]
            continue
        shares = np.column_stack([own[:, 1], own[:, 2], np.full(len(own), least)])
        now = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = shares * now
            now = (part / part.sum(axis=1, keepdims=True) * own[:, 3:]).sum(axis=0) / own[:, 3].sum()
        now = np.maximum(now, [0, 0, 1e-6])
        weights[b] = now / now.sum()
    return weights


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", fold: str = "fold") -> DataFrame:
    """Learn the model and score every text with it.

    ``fold`` says what a document is for: ``learn`` and ``weigh`` documents give the counts, the latter also decide the mixture weights, and
    all others are only scored. Returns ``(key, n_tokens, n_known, train_tokens, base_score, score)``; scores are log10 probabilities,
    ``base_score`` that of single words with one added to every count. A null text counts as
    empty and has only its end as a token. Keys must be integers.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language_model")
    chosen = F.when(F.col(fold).isin(LEARN, WEIGH), F.col(fold)).otherwise(SCORE)
    blocks = None
    for name in (LEARN, WEIGH, SCORE):
        part = store_blocks(docs.where(chosen == name), f"{folder}/{name}", BLOCK_CHARS, _shape,
                            "keys array<long>, sizes array<long>, tokens long, words binary, text binary", (key, text))
        part = part.withColumns({"fold": F.lit(name), "block": F.col("block") * 3 + (LEARN, WEIGH, SCORE).index(name)})
        blocks = part if blocks is None else blocks.unionByName(part)
    tokens = dict(blocks.groupBy("fold").agg(F.sum("tokens")).collect())
    n_tokens = sum(tokens.values())

    def stored(name: str, ask) -> DataFrame:
        count_keys(blocks, ask, n_tokens).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored("word_counts", lambda row: _Block(row).ask_words())
    pairs = stored("pair_counts", lambda row: _Block(row).ask_pairs())

    def kinds(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                counts = unpack(data, np.uint64).reshape(-1, 3)
                leads = counts[counts[:, 2] > 0]
                yield pa.RecordBatch.from_pydict({"learn": [int((leads[:, 0] > 0).sum())], "all": [int((leads[:, :2].sum(axis=1) > 0).sum())]})

    found = words.select("totals").mapInArrow(kinds, "learn long, all long").agg(F.sum("learn"), F.sum("all")).first()
    learn_kinds, all_kinds = (max(0, (n or 0) - 1) for n in found)  # without the start of a text
    learn_tokens = tokens.get(LEARN, 0)
    all_tokens = learn_tokens + tokens.get(WEIGH, 0)

    def grid(row: dict, totals: list[np.ndarray]):
        pair, context, word = _Block(row).counts(totals, [0])
        shares = [np.divide(a, b, out=np.zeros(len(a)), where=b > 0) for a, b in ((pair, context), (word, np.full(len(word), float(learn_tokens))))]
        steps = [np.where(s > 0, 1 + np.minimum(_CELLS - 2, np.floor(-2 * np.log2(np.where(s > 0, s, 1)))), 0).astype(np.int64) for s in shares]
        cells, place, counts = np.unique((bucket(context) * _CELLS + steps[0]) * _CELLS + steps[1], return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts), *(pa.array(np.bincount(place, s)) for s in shares)], names=["cell", "n", "pair", "word"])

    weighed = answered(blocks.where(F.col("fold") == WEIGH), [
        (a.where(F.col("block") % 3 == 1), 3) for a in (words, pairs)], grid, "cell long, n long, pair double, word double")
    rows = weighed.groupBy("cell").agg(*(F.sum(c) for c in ("n", "pair", "word"))).collect()
    weights = fit_weights([(c // _CELLS**2, p / n, w / n, n) for c, n, p, w in rows], 1 / (learn_kinds + 1))

    result = "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    arrow = arrow_schema(result)

    def score(row: dict, totals: list[np.ndarray]):
        block = _Block(row)
        pair, context, word = block.counts(totals, [0, 1])
        own = weights[bucket(context)]
        chance = own[:, 0] * pair / np.maximum(context, 1) + own[:, 1] * word / max(all_tokens, 1) + own[:, 2] / (all_kinds + 1)
        add = lambda values: np.add.reduceat(values, block.starts)
        base = np.log10((word + 1) / (all_tokens + all_kinds + 1))
        yield pa.RecordBatch.from_arrays([
            pa.array(block.keys, pa.int64()), pa.array(add(np.ones(len(word), np.int64))), pa.array(add((word > 0).astype(np.int64))),
            pa.array(np.full(len(block.keys), all_tokens)), pa.array(add(base)), pa.array(add(np.log10(chance)))], schema=arrow)

    return answered(blocks, [(words, 3), (pairs, 3)], score, result).withColumnRenamed("key", key)

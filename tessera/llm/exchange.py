"""Global counts of very many keys, asked for by blocks of documents.

A corpus is stored as blocks, one row each. A block asks for the totals of its keys (hashes of
words or passages) in sorted arrays cut by key range. The task of a range adds up what all
blocks hold and answers each block in the order of its keys. A frequent key reaches
the shuffle once for each block, and ranges of hashes are even, so no key makes a task large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import arrow_schema, pack, small, texts, unpack

ASKS = "block long, part long, keys binary, counts binary"
ANSWERS = "block long, part long, totals binary"
#: Keys that the task of one range gets at once, about.
RANGE_KEYS = 2_000_000


def store_blocks(docs: DataFrame, path: str, most_chars: int, shape: Callable[[list, list[str]], dict], schema: str,
                 columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Write documents as blocks of about ``most_chars`` characters, one row each, and read them back.

    ``shape`` turns the keys and texts of a block into its row; a null text counts as empty.
    """
    arrow = arrow_schema(f"block long, {schema}")

    def blocks(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        keys, rows, size = [], [], 0

        def row():
            return pa.RecordBatch.from_pylist([{"block": number, **shape(keys, rows)}], schema=arrow)

        for batch in small(batches):
            for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                keys.append(key)
                rows.append(text)
                size += len(text)
                if size >= most_chars:
                    yield row()
                    number, keys, rows, size = number + 1, [], [], 0
        if keys:
            yield row()

    plain = docs.select(F.col(columns[0]).cast("long"), F.col(columns[1]).cast("string"))
    plain.mapInArrow(blocks, f"block long, {schema}").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_keys(blocks: DataFrame, ask: Callable[[dict], tuple[np.ndarray, np.ndarray]], n_keys: int) -> DataFrame:
    """Totals over all blocks of the keys of each block: ``(block, part, totals)``.

    After a key's totals comes a one in exactly one of the blocks that hold it, and a zero in the others.
    ``ask`` gives for a block its sorted, different keys and a row of counts for each;
    ``n_keys`` is about how many keys all blocks have together.
    """
    parts = max(1, -(-n_keys // RANGE_KEYS))

    asked, given = arrow_schema(ASKS), arrow_schema(ANSWERS)

    def asks(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, counts = ask(row)
                part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                yield pa.RecordBatch.from_pylist([
                    {"block": row["block"], "part": p, "keys": pack(keys[a:b]), "counts": pack(counts[a:b].astype(np.uint32).ravel())}
                    for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a
                ], schema=asked)

    def answer(part: int, rows: list[tuple]) -> pa.RecordBatch:
        keys = [unpack(r[1], np.uint64) for r in rows]
        counts = np.concatenate([unpack(r[2], np.uint32).reshape(len(k), -1) for k, r in zip(keys, rows)])
        every, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        leads = np.zeros(len(place), np.uint64)
        leads[first] = 1
        totals = np.column_stack([*(np.bincount(place, c, len(every))[place].astype(np.uint64) for c in counts.T), leads])
        ends = np.cumsum([0, *map(len, keys)])
        return pa.RecordBatch.from_pylist([
            {"block": r[0], "part": part, "totals": pack(totals[a:b].ravel())} for r, a, b in zip(rows, ends[:-1], ends[1:])], schema=given)

    def answers(batches):
        part, rows = None, []
        for batch in batches:
            for block, own, keys, counts in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if own != part and rows:
                    yield answer(part, rows)
                    rows = []
                part = own
                rows.append((block, keys, counts))
        if rows:
            yield answer(part, rows)

    dealt = blocks.mapInArrow(asks, ASKS).repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part")
    return dealt.mapInArrow(answers, ANSWERS)


def answered(blocks: DataFrame, answers: list[tuple[DataFrame, int]], use: Callable[[dict, list[np.ndarray]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Bring each block together with its answers and apply ``use`` to the block's row and the totals.

    ``answers`` lists results of :func:`count_keys` with the number of values that each key has; ``use`` gets them as
    arrays with a line for each key of the block, in order.
    """
    columns = [c for c in blocks.columns if c != "block"]
    rows = blocks.select("block", F.lit(len(answers)).alias("kind"), F.lit(0).cast("long").alias("part"), F.lit(None).cast("binary").alias("totals"), *columns)
    for kind, (own, _) in enumerate(answers):
        rows = rows.unionByName(own.select("block", F.lit(kind).alias("kind"), "part", "totals"), allowMissingColumns=True)

    widths = [n for _, n in answers]

    def apply(batches) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in widths]
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["kind"] < len(widths):
                    held[row["kind"]].append(unpack(row["totals"], np.uint64))
                    continue
                yield from use(row, [np.concatenate([*x, np.zeros(0, np.uint64)]).reshape(-1, n) for x, n in zip(held, widths)])
                held = [[] for _ in widths]

    return rows.repartition(max(1, blocks.count()), "block").sortWithinPartitions("block", "kind", "part").mapInArrow(apply, schema)

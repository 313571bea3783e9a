"""Periodic runs against the definition, on made-up words of small alphabets and on odd texts."""

import hashlib
import random

import numpy as np

from tessera.llm import periodic


def runs_by_definition(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(12, 2 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts(rng, n):
    for _ in range(n):
        letters, words = rng.choice(["a", "ab", "abc", "abcdefghij"]), []
        for _ in range(rng.randint(0, 5)):
            part = rng.choices(letters, k=rng.randint(1, 40))
            words += (part * rng.choice([1, 1, 2, 2, 3, 9]))[: rng.randint(1, 150)]
        yield words


def test_runs_equal_the_definition():
    rng = random.Random(1)
    texts = [*made_up_texts(rng, 3000), ["a"] * 700, ["a", "b"] * 300 + ["a"], list("abababa") * 2, [], ["a"] * 11, ["a"] * 12]
    word = "ab"
    for _ in range(8):
        word += word[: len(word) // 2 + 1][::-1]
        texts.append(list(word * 2))
    for part in (texts[:1], texts):
        _, (own, start, length, period), kept = periodic.runs_of_texts([" ".join(x).encode() for x in part])
        got = [[] for _ in part]
        for i, *run in zip(own.tolist(), start.tolist(), length.tolist(), period.tolist()):
            got[i].append(tuple(run))
        for words, runs, rest in zip(part, got, kept, strict=True):
            assert runs == runs_by_definition(words)
            gone = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert rest.decode() == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(2)
    values = rng.permutation(100)
    tree = periodic.WaveletTree(values)
    low, high, limit = rng.integers(0, 50, 300), rng.integers(51, 101, 300), rng.integers(0, 300, 300)
    assert tree.below(low, high, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, limit)]
    place = rng.integers(0, high - low)
    assert tree.select(low, high, place).tolist() == [np.sort(values[a:b])[p] for a, b, p in zip(low, high, place)]


def test_runs_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic, "_CHUNK_BYTES", 500)
    rows = [None, "", " \t", "é\x0bé\x1cx " * 20, "same words here", "same words here", "x " * 30_000, "a b " * 6 + "c"]
    docs = spark.createDataFrame([(i, x, 0, "x") for i, x in enumerate(rows)], "doc_id long, text string, runs int, longest string")
    found = periodic.run_digest(periodic.periodic_runs(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in found] == [
        (0, None, None, None, None)] * 3 + [(1, 0, 40, 2, 20_000)] + [(0, None, None, None, None)] * 2 + [(1, 0, 30_000, 1, 30_000_000), (1, 0, 12, 2, 6000)]
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (found[0]["runs_sha256"], found[0]["collapsed_sha256"]) == (digest(""), digest(""))
    assert (found[7]["runs_sha256"], found[7]["collapsed_sha256"]) == (digest("0,12,2\n"), digest("a b c"))
    assert periodic.periodic_runs(docs.limit(0)).count() == 0

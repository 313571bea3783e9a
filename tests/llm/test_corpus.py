"""The language model against direct counting, and the pipeline over stored tables."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import language_model


def test_scores_follow_direct_counts(spark, tiny, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 50_000)
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, " \t The\x0bthe ÉA ")], "doc_id long, text string"))
    docs = docs.withColumn("fold", F.element_at(F.array(*map(F.lit, ("learn", "learn", "weigh", "other"))), (F.pmod("doc_id", F.lit(4)) + 1).cast("int")))
    found = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = {r["doc_id"]: ([*re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").translate(lower)), None], r["fold"]) for r in docs.collect()}
    counts = Counter(w for own, fold in rows.values() if fold != "other" for w in own)
    total = sum(counts.values())
    for key, (own, _) in rows.items():
        got = found[key]
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(got["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    held_out = [k for k, (_, fold) in rows.items() if fold == "other"]
    assert sum(found[k]["score"] for k in held_out) > sum(found[k]["base_score"] for k in held_out)


def test_chances_of_all_words_sum_to_one():
    weights = language_model.fit_weights([(3, 0.5, 0.1, 10), (3, 0.0, 0.01, 5), (5, 0.2, 0.1, 2)], 1e-4)
    assert all(math.isclose(w.sum(), 1) and w[2] > 0 for w in weights)


def test_pipeline_cleans_the_corpus(spark, tmp_path):
    # Made-up documents: the address and the passages belong to nobody.
    plain = " ".join(f"word{i} of the text" for i in range(60))
    passage = " ".join(f"question{i}" for i in range(20))
    rows = [(1, plain, "en"), (2, plain + " end", "en"), (3, f"some words {passage} and more", "en"), (4, "mail a@b.org please", "en"), (5, "12 !", None), (6, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("row", F.lit(1)).withColumns({c: F.lit("m") for c in ("masked", "_masked", "stays", "a.b")})
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
        if name != "token ids":
            assert docs.columns == columns
        if name == "personal data":
            assert docs.where("doc_id = 4").first()["text"] == "mail [email] please"
    assert kept == {"language": [1, 2, 3, 4], "near copies": [1, 3, 4], "benchmark passages": [1, 4], "personal data": [1, 4], "token ids": [1, 4]}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "ещё слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for labelled in (docs, docs.withColumn("lang", F.when(F.col("doc_id") == 2, "en"))):
        kept = corpus_pipeline.known_language(spark, labelled, "")
        assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]

import pytest
from tessera.plans import text as plans
from tests.oracle import assert_matches, duckdb_rows


def lines(spark, values):
    # Corpus lines made up for the test.
    return spark.createDataFrame([(f"d{i % 2}", i, v) for i, v in enumerate(values)], "doc_name STRING, line_no BIGINT, line STRING")


@pytest.mark.parametrize("name,sql", [
    ("word_count", "WORD_COUNT_SQL"), ("word_count_stats", "WORD_COUNT_STATS_SQL"),
    ("top_words", "TOP_WORDS_SQL"), ("word_count_upsert", "WORD_COUNT_SQL"),
    ("document_keywords", "DOCUMENT_KEYWORDS_SQL"),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, sql, folder):
    data = request.getfixturevalue(folder)
    assert_matches(getattr(plans, name)(spark, data), data, getattr(plans, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_collocations_match_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: r.score for r in plans.word_collocations(spark, data).collect()}
    want = {r[:3]: r[3] for r in duckdb_rows(data, plans.WORD_COLLOCATIONS_SQL)[1]}
    # The terms of a small score nearly cancel out, so it has fewer right digits in the SQL.
    assert got and got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in got)


def test_vocabulary_estimate_within_five_percent(spark, sf001):
    approx = plans.distinct_words_approx(spark, sf001).first()
    exact = plans.word_count_stats(spark, sf001).first()
    assert approx.n_lines == exact.n_lines
    assert abs(approx.approx_words - exact.n_words) <= 0.05 * exact.n_words


def test_frequent_words_meet_the_report_bounds(spark, odd):
    counts = {r.word: r["count"] for r in plans.word_count(spark, odd).collect()}
    n = sum(counts.values())
    got = {r.word: r.est_count for r in plans.frequent_words_approx(spark, odd).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= 0.0005 * n
        assert abs(est - counts[word]) <= 0.0001 * n


def test_written_counts_are_hashed_and_sorted(spark, scratch):
    import glob
    import os

    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as fh:
        fh.write("b a b\nc\n")
    plans.run_word_count(spark, folder, f"{scratch}/out", partitions=3)
    parts = sorted(glob.glob(f"{scratch}/out/part-*"))
    assert 1 <= len(parts) <= 3
    seen = []
    for p in parts:
        words = [line.rstrip("\n").split("\t") for line in open(p)]
        assert [w for w, _ in words] == sorted(w for w, _ in words)
        seen += words
    assert sorted(seen) == [["a", "1"], ["b", "2"], ["c", "1"]]

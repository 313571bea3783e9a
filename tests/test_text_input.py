"""Jobs on raw text files give what they give on the stored tables."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import classify, links
from tessera.session import session_conf
from tessera.sources.tables import read_table
from tessera.sources.text import store_lines


def to_text(spark, data, name, column, folder):
    """Write a table's lines, those with a line break inside left out, and return them in order."""
    rows = read_table(spark, data, name).where(~F.col(column).rlike("[\\r\\n]"))
    rows.coalesce(1).sortWithinPartitions(*rows.columns[:2]).select(column).write.text(f"{folder}/text/{name}")
    return [r[column] for r in rows.orderBy(*rows.columns[:2]).collect()]


def test_lines_keep_their_order_across_splits(spark, tiny, scratch):
    want = to_text(spark, tiny, "train_rows", "line", scratch)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}):
        stored = store_lines(spark, f"{scratch}/text/train_rows", scratch, "train_rows")
    assert [r["line"] for r in stored.orderBy("file_name", "line_no").collect()] == want
    assert stored.select("file_name", "line_no").distinct().count() == len(want)


def test_ranking_from_a_text_dump(spark, tiny, scratch):
    to_text(spark, tiny, "page_dump", "record", scratch)
    store_lines(spark, f"{scratch}/text/page_dump", scratch, "page_dump")
    found, want = (links.run_page_rank_top100(spark, data, f"{scratch}/{out}").collect() for data, out in ((scratch, "a"), (tiny, "b")))
    assert [r["page"] for r in found] == [r["page"] for r in want]
    assert [r["rank"] for r in found] == pytest.approx([r["rank"] for r in want], rel=1e-12)


def test_training_and_scoring_from_text(spark, tiny, scratch):
    for name in classify.SOURCES:
        to_text(spark, tiny, name, "line", scratch)
        store_lines(spark, f"{scratch}/text/{name}", scratch, name)
    found, want = (classify.run_svm_train_validate(spark, data, data, f"{scratch}/{out}").collect() for data, out in ((scratch, "a"), (tiny, "b")))
    assert found == want
    scored, expected = (
        [r["prediction"] for r in classify.run_svm_batch_score(spark, f"{scratch}/b/model", data).orderBy("file_name", "line_no").collect()]
        for data in (scratch, tiny)
    )
    assert scored == expected

"""Word-frequency jobs over the ``corpus_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ranking, text
from tessera.operators.store import KeyedStore
from tessera.session import work_dir
from tessera.sinks.text import write_delimited
from tessera.sources.tables import read_table
from tessera.sources.text import read_lines


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequency of every token: ``(word, count)``."""
    return text.word_count(corpus(spark, data_dir))


def run_word_count(spark: SparkSession, input_path: str, out_dir: str, partitions: int) -> None:
    """Count every line of a text folder and write ``word<TAB>count`` lines,
    hashed by word into ``partitions`` files and sorted within each."""
    counts = text.word_count(read_lines(spark, input_path))
    write_delimited(counts, out_dir, "\t", "word", partitions)


_TOKENS = r"""
SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_TOKENS}) WHERE word <> '' GROUP BY word
"""


def word_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, tokens emitted and distinct words, in one row."""
    return text.word_count_stats(corpus(spark, data_dir))


WORD_COUNT_STATS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM corpus_lines) AS n_lines,
       CAST(sum(count) AS BIGINT) AS n_tokens,
       CAST(count(*) AS BIGINT) AS n_words
FROM ({WORD_COUNT_SQL})
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the larger word."""
    counts = text.word_count(corpus(spark, data_dir))
    return ranking.top_k(counts, [F.col("count").desc(), F.col("word").desc()], k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word DESC) AS INTEGER) AS position, word, count
FROM ({WORD_COUNT_SQL})
ORDER BY count DESC, word DESC
LIMIT 100
"""


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line count and approximate vocabulary size."""
    return text.distinct_words_approx(corpus(spark, data_dir))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with estimated counts."""
    return text.frequent_words(corpus(spark, data_dir), share=0.001)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set phrases: neighbouring words that stand together more often than chance explains."""
    return text.collocations(corpus(spark, data_dir))


WORD_COLLOCATIONS_SQL = r"""
WITH w AS (SELECT list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS w FROM corpus_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, CAST(count(*) AS BIGINT) AS count FROM p GROUP BY ALL),
t AS (
  SELECT first, second, count, CAST(count AS DOUBLE) AS o, CAST(sum(count) OVER (PARTITION BY first) AS DOUBLE) AS a,
         CAST(sum(count) OVER (PARTITION BY second) AS DOUBLE) AS b, CAST(sum(count) OVER () AS DOUBLE) AS n
  FROM c
)
SELECT first, second, count,
       2 * (o * ln(o * n / (a * b))
            + CASE WHEN a > o THEN (a - o) * ln((a - o) * n / (a * (n - b))) ELSE 0 END
            + CASE WHEN b > o THEN (b - o) * ln((b - o) * n / ((n - a) * b)) ELSE 0 END
            + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
FROM t WHERE o * n > a * b
"""


def _sum_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def word_count_store(spark: SparkSession, path: str) -> KeyedStore:
    """The stored word-count table, keyed by word, absorbing one batch per document."""
    return KeyedStore(spark, path, _sum_counts, "doc_name", ["word"])


def merge_documents(store: KeyedStore, lines: DataFrame) -> int:
    """Add the token counts of every document not yet merged into ``store``."""
    return store.merge(text.word_count_by(lines, "doc_name"))


def word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept in a stored table and updated document by document.

    Runs against a fresh store under the session's shared folder; merging a
    document twice leaves every count unchanged.
    """
    store = word_count_store(spark, work_dir(spark, "word_count_upsert"))
    merge_documents(store, corpus(spark, data_dir))
    return store.current("word STRING, count BIGINT").select("word", "count")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` files back as ``(word, count)``.

    Tokens never contain a tab, so the first tab ends the word.
    """
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count")
    )


def word_count_text_round_trip(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Write the corpus word counts as hashed, sorted text files under the
    shared folder and read them back; the result equals ``word_count``."""
    out = work_dir(spark, "word_count_text_round_trip")
    write_delimited(text.word_count(corpus(spark, data_dir)), out, "\t", "word", partitions)
    return read_word_counts(spark, out)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each document apart from the rest of the corpus."""
    return text.keywords(corpus(spark, data_dir), "doc_name")


DOCUMENT_KEYWORDS_SQL = r"""
WITH t AS (
  SELECT doc_name, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines
),
c AS (SELECT doc_name, word, count(*) AS count FROM t WHERE word <> '' GROUP BY doc_name, word),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (
  SELECT doc_name, word, count,
         round(count * ln((SELECT count(DISTINCT doc_name) FROM corpus_lines) / df), 6) AS score
  FROM c JOIN d USING (word)
)
SELECT doc_name,
       CAST(row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, word DESC) AS INTEGER) AS position,
       word, CAST(count AS BIGINT) AS count, score
FROM s
QUALIFY position <= 10
"""

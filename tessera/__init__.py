"""tessera: batch and streaming analytics jobs on Spark DataFrames.

Word frequencies, per-station weather statistics, link extraction from page
dumps, PageRank with top-k reports and binary classification, written as
composable DataFrame -> DataFrame operators (``tessera.operators``), readers
and writers (``tessera.sources``, ``tessera.sinks``), column expressions
(``tessera.functions``), end-to-end jobs over stored tables
(``tessera.plans``) and Structured Streaming jobs (``tessera.streaming``).
"""

__version__ = "0.1.0"

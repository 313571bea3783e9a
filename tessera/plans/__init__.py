"""End-to-end jobs over a data folder of stored input tables.

Each job takes ``(spark, data_dir)`` and returns its result DataFrame; jobs
with side outputs (text files, stored tables, models) also have a ``run_*``
form that takes the output folder as an argument. Reference SQL for DuckDB
sits beside the job it describes, as ``*_SQL`` constants over views named
after the input tables.
"""

"""Jobs for a large SQL course, built on the rest of the library.

Learners connect to a practice database, run statements, submit scripts and receive grades.
Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data also
accept an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL are followed by a ``<JOB NAME>_SQL`` constant: a DuckDB
reference query over the same tables, which the tests use to validate the job's output.
"""

"""Predefined queries over a dataset directory.

Each query is a function of ``(spark, data_dir)`` that composes sources, operators and jobs and
returns a DataFrame. Jobs run from here write to the application's scratch directory; call them
directly to write to persistent paths.

Where a result can be expressed in SQL, a constant next to the query holds a DuckDB reference
implementation, written for clarity rather than scale. The tests validate the query against it.
"""

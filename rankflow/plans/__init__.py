"""Batch jobs, grouped by domain.

A job is a function ``job(spark, source, **options)`` that returns its result as a DataFrame. ``source``
specifies the input table locations (see ``rankflow.sources.tables``). Jobs with a custom output format
also write files when given an ``output`` path.

Jobs that can be expressed in SQL have a reference ``.sql`` file of the same name in the same directory. The
tests run it in DuckDB and compare the results.
"""

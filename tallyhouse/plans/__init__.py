"""Batch jobs and reports, one module per subject area.

Each module contains, in order, its table definitions, the transformations that compute those
tables, the jobs that load them into a ``Warehouse`` for a given period, and its reports. A report
takes ``(spark, data_dir)``, runs its upstream jobs in a scratch warehouse and returns the result.
The corresponding ``*_sql`` module implements each result independently in DuckDB SQL.
"""

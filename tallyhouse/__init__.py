"""Warehouse modelling and product analytics on Apache Spark.

* ``functions``: column expressions.
* ``operators``: table-agnostic DataFrame transformations.
* ``sources``: raw tables, the warehouse, CSV files and databases.
* ``plans``: batch jobs and reports, one module per subject area.
* ``streaming``: Structured Streaming jobs with their sources and sinks.
"""

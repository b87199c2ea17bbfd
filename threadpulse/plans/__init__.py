"""Predefined queries. Each takes a session and an input table directory, and returns a DataFrame.

Queries that write tables also take an ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Queries that replay a stream need a fresh directory for each run;
otherwise the replayed messages would be processed as new data.

Where a query has an exact result, an accompanying ``*_SQL`` constant provides a reference
implementation in DuckDB SQL, and the tests assert that both results match.
"""

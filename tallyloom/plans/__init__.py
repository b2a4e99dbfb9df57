"""Jobs and reports, with one package per domain.

In each package, ``queries`` and ``jobs`` contain the entry points, which take a session and a data
root. Queries are read-only; jobs also write output. The other modules implement the DataFrame
transformations. ``sql`` provides reference implementations in DuckDB SQL for the tests.
"""

"""Business logic, with one package per domain.

In each package, `queries.py` exposes the logic as functions of (spark, data_dir), and `sql/`
holds the reference SQL queries that define the exact results expected by the tests.
"""

"""Reports, dashboard measures, checks and warehouse builds.

Each module holds pure DataFrame functions (they take the deduplicated views
from :mod:`tidemark.operators.history` and return a report) and, beside them,
the same report written as DuckDB SQL over the input tables, used by the
tests as an independent statement of what the report returns.
"""

"""Jobs over the churn tables: each takes a session and the folder holding the
tables, runs one analysis end to end, and returns its result as a DataFrame.
Constants ending in ``_SQL`` state the same result in plain SQL over the same
tables; the tests run them in DuckDB and compare."""

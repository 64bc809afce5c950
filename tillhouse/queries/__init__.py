"""Ready-made queries, each a function of a session and a folder of input tables.

A query that stores something writes to a new warehouse in the session's scratch space. The
``*_sql`` modules state the same results in DuckDB's SQL, and the tests compare the two.
"""

"""Ready-made queries, each a function of a session and a folder of input tables.

The folder holds `<table>.parquet` for the tables that a query reads; see `sources.tables`. A query
that stores something does so in a scratch warehouse of its own and returns what it stored, so the
folder is never changed. Beside each group of queries lie the `.sql` files that state their results
independently, for DuckDB; see `statements`.
"""

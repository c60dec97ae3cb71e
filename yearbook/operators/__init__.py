"""DataFrame-to-DataFrame operators, grouped by pipeline stage.

In each group, ``queries`` applies the operators to the tables in a data folder, and ``sql`` provides
independently written DuckDB reference queries that the tests compare results against.
"""

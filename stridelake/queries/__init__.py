"""Named queries over a store folder.

Each query is a function ``(spark, root) -> DataFrame`` that reads the tables
of the store at ``root`` and returns a lazy result; nothing is collected.
Where a query's result can be stated in SQL, the module holds that SQL beside
it as a constant ending in ``_SQL``, written for DuckDB over views named after
the store's tables, and the tests compare the two.
"""

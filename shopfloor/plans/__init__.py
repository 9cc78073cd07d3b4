"""Business analyses, table jobs and loads, each a function of (spark, source, **parameters).

``source`` is either a folder holding the Parquet exports (``<folder>/<table>.parquet``)
or a :class:`shopfloor.sources.tables.RetailTables`. Parameters default to the values
the business questions use. Each analysis with an exactly stated result has a
``<NAME>_SQL`` constant beside it: DuckDB SQL over the same tables, used as a check.
"""

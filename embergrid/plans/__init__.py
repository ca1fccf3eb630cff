"""Predefined analyses for the taxi study, each a function of `(spark, data_dir)`.

Where a result can be expressed in SQL, a sibling `*_sql` module provides a straightforward DuckDB reference query.
The tests compare the two.
"""

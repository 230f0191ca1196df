"""Predefined jobs over the data directory of a movie service and news archive.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
``output_dir`` and resume from it where applicable; it defaults to a new directory under the
cluster's shared directory. :mod:`factorloom.sources.catalog` lists the tables.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB queries for the results that
can be expressed in SQL. The tests compare the two.
"""

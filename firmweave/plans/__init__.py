"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the directory of input tables. Queries that write intermediate tables also accept
``output_dir``. If it is omitted, the tables go to scratch storage, which lasts for the lifetime
of the application.
"""

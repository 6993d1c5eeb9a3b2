"""Clean, integrate and profile records of multi-sport games on Apache Spark.

``functions`` and ``operators`` work on any table, ``sources`` reads and writes data, and ``plans``,
``models`` and ``streaming`` contain the jobs for athlete entries and medal tallies. ``queries``
exposes each result as a function that takes a session and a directory of Parquet tables.
"""

__version__ = "0.1.0"

"""Runnable jobs: each takes a SparkSession and a ``source`` directory, and returns its result.

Jobs that persist tables or write files also take an ``output`` directory. If it is omitted, they
use a temporary directory that exists for the lifetime of the Spark application.
"""

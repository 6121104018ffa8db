"""Batch analyses of the registry, one package per topic.

In each package, ``jobs`` holds the entry points, which take a SparkSession and a data directory.
The other modules implement the DataFrame transformations, and ``sql`` provides independent
reference queries for validating the results.
"""

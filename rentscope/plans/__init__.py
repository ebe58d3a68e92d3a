"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``. If it is omitted, they write to a temporary
directory that exists for the lifetime of the Spark application.
"""

"""Batch jobs, grouped by domain.

Each job takes ``(spark, data_dir)``, reads the marketplace tables in that directory and returns a
DataFrame. Most are thin wrappers around a reusable transformation of typed DataFrames.
Transformations keep monetary values as exact decimals; jobs return them as doubles. Jobs that
write output also accept ``output_dir``, which defaults to a new shared directory.
"""

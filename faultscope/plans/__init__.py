"""Batch jobs: each reads its tables from ``data_dir``, applies operators and returns the result.

Jobs that publish tables write them to named subfolders of ``output_dir``. If it is omitted,
they write to a temporary folder that exists for the lifetime of the Spark application.
"""

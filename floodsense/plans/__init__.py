"""Whole jobs: each function reads the tables in one folder and returns a DataFrame.

These are the entry points a scheduler calls with ``(spark, tables_dir)``;
they fix the deployment's default parameters and compose the operators.
"""

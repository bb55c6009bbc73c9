"""Predefined plans: each job and report as a function that takes a session and dataset path and returns a DataFrame.

Plans never modify their input dataset. A plan that runs a job uses a new store in the cluster's shared directory
and returns the job's output, so it serves as both a dry run and a usage example. Run dates are keyword arguments
whose defaults assume a dataset ending in January 2022.

Each module has a companion `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""

"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs
that persist tables also take ``output_dir``. Most jobs have a companion ``.sql`` file that computes the same
result in plain DuckDB SQL and serves as a readable specification against which the job is tested.
"""

"""Batch jobs and their DataFrame transformations.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that accept
`output_dir` also write their result, defaulting to a scratch directory kept until Spark stops.
"""

"""Batch jobs over the company sources. Each takes a SparkSession and the directory containing the tables."""

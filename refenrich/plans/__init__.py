"""Batch jobs.  Each takes a SparkSession and the folder holding the input
tables, and returns its result as a DataFrame (read back from what it wrote
when the job has outputs)."""

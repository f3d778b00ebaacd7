"""Batch jobs that take input and output paths, run the operators and commit the results."""

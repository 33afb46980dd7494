"""Batch jobs that chain operators and models and write their results to an output folder."""

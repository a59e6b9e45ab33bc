"""Batch jobs that orchestrate transformations and write their results to the warehouse."""

"""Batch jobs that run the operators and save their tables, reports and models."""

"""Batch jobs that execute the plans and publish files and tables."""

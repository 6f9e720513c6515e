"""Batch jobs: chains of operators that read inputs and publish tables."""

"""Batch jobs that create and maintain tables."""

"""Batch jobs that change stored state: landing, loading, merging and maintenance."""

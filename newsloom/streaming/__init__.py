"""Structured Streaming jobs that can stop and resume without losing or duplicating rows."""

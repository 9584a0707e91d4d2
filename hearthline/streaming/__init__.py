"""Structured Streaming jobs. Each processes available input, stops, and returns its output table.

When rerun with the same output folder, a job resumes from its checkpoint.
"""

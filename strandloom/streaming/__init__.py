"""Structured Streaming jobs.

Each job stores its tables and checkpoint under one `root` directory and returns a writer that only needs a trigger.
When restarted with the same root, it resumes from its checkpoint with exactly-once semantics.
"""

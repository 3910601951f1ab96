"""Structured Streaming jobs that incrementally update tables as reports and files arrive.

Each job is a class. ``writer()`` returns a ``DataStreamWriter`` for the caller to set a trigger on and
start, and ``read()`` returns the table as of the last completed batch. Checkpoints are stored in the job's
folder, and writes are keyed by batch ID, so a restart neither loses nor duplicates data.
"""

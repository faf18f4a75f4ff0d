"""Structured Streaming jobs.

Each job consists of a :class:`~curbflow.streaming.runner.Stream`, which runs live or over a backlog, and a function
``(spark, data_dir, out_dir=None)`` that processes all available messages in a directory and returns the stored output.
Calling it again with the same ``out_dir`` resumes from the checkpoint.
"""

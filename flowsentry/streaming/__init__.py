"""Structured Streaming jobs that process flows incrementally.

Each job is a class that stores its tables and checkpoints in one directory. ``start`` returns the
running queries, and the other methods read the output written so far. When restarted on the same
directory, a job resumes from its checkpoint without double counting.

By default a job processes the available data and stops, which suits scheduled runs. With an
``interval`` such as ``"1 minute"`` it keeps running on a processing-time trigger.
"""

"""Streaming versions of the batch jobs.

Each micro-batch is written in a single store commit that also records its batch ID, so reprocessing
a batch after a restart is a no-op. No job drops late data.
"""

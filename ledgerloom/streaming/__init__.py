"""Incremental versions of the jobs on Structured Streaming.

Each job reads its input folder as a file stream, keeps its progress in a
checkpoint under the output folder, and can be stopped and restarted at any
time: the file sink (or the batch-id-keyed upsert) makes every micro-batch
count exactly once.  ``run_*`` functions drain everything available
(``availableNow``) and return the output table.
"""

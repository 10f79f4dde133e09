"""Structured Streaming versions of the counting jobs.

Rows land as files in a landing folder and are read with Spark's file
source. Every sink here is a ``foreachBatch`` that writes the batch's output
under ``batch_id=<n>`` and overwrites it on a replay, so a restart from the
checkpoint resumes without loss or double counting. No watermark is used:
rows of any lateness are accepted, and the state kept is one row per
(release, municipality), which does not grow with the rows.
"""

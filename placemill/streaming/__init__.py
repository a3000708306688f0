"""Structured Streaming versions of the jobs, for tables that workers are still appending to.

Rows can arrive days or months late and must not be dropped, so there is no watermark. Each job
keeps keyed state in Spark's state store, where a micro-batch looks up only its own keys. Output
tables are written with one commit per micro-batch, but are never read back.
"""
